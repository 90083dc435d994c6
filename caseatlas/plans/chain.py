"""The shared chain from raw feed tables to per-area series.

``CaseChain`` builds each stage lazily and once per instance, so a query
that needs several stages reuses one logical plan for the common part and
Spark can reuse its exchanges.  Nothing is collected except scalars such as
the newest calendar date.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas import rules
from caseatlas.operators import capacity, geography, series as ts
from caseatlas.operators.ratios import display_ratio_columns, with_net_ratios
from caseatlas.session import stored
from caseatlas.sources import census, county_series, daily_reports, features, hospitals, labor
from caseatlas.sources.raw import read_raw


class CaseChain:
    """Stages of the case pipeline over the raw tables in ``folder``.

    With ``daily_rows``, an already loaded daily table, the raw report lines are not parsed.
    """

    def __init__(self, spark: SparkSession, folder: str, corrections=rules.DEFAULT_CORRECTIONS,
                 cutover: str = rules.SERIES_CUTOVER, max_history: int = rules.MAX_HISTORY,
                 materialize_stages: bool = True, daily_rows: DataFrame | None = None):
        self.spark = spark
        self.stored_daily_rows = daily_rows
        self.materialize_stages = materialize_stages
        self.folder = folder
        self.corrections = corrections
        self.cutover = cutover
        self.max_history = max_history

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table under the shared checkpoint folder and
        read it back, cutting the lineage at a point where the data has shrunk.

        Later stages then plan against a small scan instead of the whole raw
        chain, every branch that needs the table reads it once, and a lost
        executor recomputes from the table rather than from the raw lines.
        The session must name a shared checkpoint folder.
        """
        return stored(df, name) if self.materialize_stages else df

    # Loaded tables -------------------------------------------------------
    @cached_property
    def key_rules(self) -> DataFrame:
        return self.raw("key_rules")

    @cached_property
    def report_lines(self) -> DataFrame:
        return self.raw("report_lines")

    @cached_property
    def accepted_files(self) -> DataFrame:
        """The latest accepted file copies, stored: one row per path."""
        return self.materialize("report-files", daily_reports.accepted_files(self.report_lines))

    @cached_property
    def daily_rows(self) -> DataFrame:
        if self.stored_daily_rows is not None:
            return self.stored_daily_rows
        return daily_reports.typed_rows(daily_reports.with_key_resolution(
            daily_reports.parse_records(self.report_lines, self.accepted_files), self.key_rules))

    @cached_property
    def daily_records(self) -> DataFrame:
        """Parsed records with resolved keys, stored for jobs that audit them several ways."""
        return self.materialize("daily-records", daily_reports.with_key_resolution(
            daily_reports.parse_records(self.report_lines, self.accepted_files), self.key_rules))

    @cached_property
    def corrected_rows(self) -> DataFrame:
        return daily_reports.apply_corrections(self.daily_rows, self.corrections)

    @cached_property
    def series_rows(self) -> DataFrame:
        return county_series.county_series_rows(self.raw("county_series"), self.key_rules)

    @cached_property
    def census(self) -> DataFrame:
        return census.census_rows(self.raw("census_counties"))

    @cached_property
    def state_codes(self) -> DataFrame:
        return census.state_codes(self.raw("census_counties"))

    @cached_property
    def delineation(self) -> DataFrame:
        return self.raw("metro_delineation")

    @cached_property
    def metros(self) -> DataFrame:
        return census.metros(self.delineation)

    @cached_property
    def members(self) -> DataFrame:
        return census.metro_members(self.delineation, self.spark)

    @cached_property
    def hospitals(self) -> DataFrame:
        return hospitals.hospital_rows(self.raw("hospitals"))

    @cached_property
    def states(self) -> DataFrame:
        return self.raw("state_names")

    @cached_property
    def labor_sheet(self) -> DataFrame:
        return self.raw("labor_area_sheet")

    @cached_property
    def labor_areas(self) -> DataFrame:
        return labor.labor_areas(self.labor_sheet)

    @cached_property
    def labor_area_counties(self) -> DataFrame:
        return labor.labor_area_counties(self.labor_sheet)

    @cached_property
    def towns(self) -> DataFrame:
        return labor.town_share_rows(self.raw("town_shares"), self.state_codes, check=False)

    @cached_property
    def employment(self) -> DataFrame:
        return labor.employment_rows(self.raw("oes_employment"))

    @cached_property
    def shapes(self) -> DataFrame:
        return features.area_shape_rows(self.raw("area_shapes"))

    # Area by day ---------------------------------------------------------
    @cached_property
    def spliced(self) -> DataFrame:
        return geography.splice_sources(self.corrected_rows, self.series_rows, self.cutover)

    @cached_property
    def county_cases(self) -> DataFrame:
        """Cases and deaths per (fips, date): the first stage where the raw lines
        have shrunk to one row per county and day, so it is stored and every
        area rollup reads it instead of parsing the lines again."""
        return self.materialize("county-day", geography.cases_by_county_day(self.spliced))

    @cached_property
    def county_capacity(self) -> DataFrame:
        return capacity.county_capacity(self.hospitals)

    @cached_property
    def metro_capacity(self) -> DataFrame:
        return capacity.metro_capacity(self.metros, self.members, self.hospitals)

    @cached_property
    def county_daily(self) -> DataFrame:
        return geography.county_daily(self.census, self.states, self.county_cases, self.county_capacity)

    @cached_property
    def metro_daily(self) -> DataFrame:
        return geography.metro_daily(self.metros, self.members, self.county_cases, self.metro_capacity)

    @cached_property
    def area_daily(self) -> DataFrame:
        return geography.area_daily(self.metro_daily, self.county_daily)

    # Series --------------------------------------------------------------
    @cached_property
    def full_calendar(self) -> DataFrame:
        return ts.report_calendar(self.area_daily, max_history=None)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.full_calendar.filter(F.col("position") <= self.max_history)

    @cached_property
    def filled(self) -> DataFrame:
        return self.materialize("gap-filled", ts.fill_gaps(self.area_daily, self.full_calendar))

    @cached_property
    def increases(self) -> DataFrame:
        return ts.with_increases(self.filled)

    def rate_change(self, zero_before_gap: bool = True) -> DataFrame:
        return ts.rate_change_rows(self.filled, zero_before_gap)

    @cached_property
    def with_rate(self) -> DataFrame:
        """Series with increases, weekly means and ``new_rate_change`` (zero before gap)."""
        return ts.with_rate_change(ts.with_weekly_averages(self.increases, True))

    @cached_property
    def display(self) -> DataFrame:
        """Series with user-facing increases, change and ratios, named as shown."""
        s = self.with_rate.drop("increase", "deaths_increase").withColumnsRenamed(
            {"signed_increase": "increase", "signed_deaths_increase": "deaths_increase"})
        return s.withColumns(display_ratio_columns("increase"))

    @cached_property
    def net(self) -> DataFrame:
        """Series with clamped increases and the bound ratios."""
        return with_net_ratios(self.increases)

    def newest_date(self):
        row = self.calendar.filter(F.col("position") == 0).select("file_date").first()
        return row["file_date"] if row else None

    def date_at(self, position: int):
        """The report date ``position`` dates before the newest; an error past the oldest."""
        row = self.full_calendar.filter(F.col("position") == position).select("file_date").first()
        if row is None and position:
            raise ValueError(f"the report calendar has no position {position}")
        return row["file_date"] if row else None

    def position_of(self, date):
        row = (self.full_calendar.filter(F.col("file_date") == F.lit(date).cast("date"))
               .select("position").first())
        return row["position"] if row else None

    def calendar_size(self) -> int:
        return self.full_calendar.count()
