"""The stored area series, brought up to date after files of past dates were republished.

Next to the series lie the county totals per date it was made from and the file copies those
came from.  A refresh parses only files that have a new copy, compares their totals with the
stored ones, and fills the series anew for just the areas that a difference reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.operators import geography, series as ts
from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.plans.chain import CaseChain
from caseatlas.session import stored
from caseatlas.sinks.versions import VersionedTables
from caseatlas.sources import daily_reports

AREA = list(ts.AREA)
_GROUPS = {"copies": ("file_path",), "county_days": ("file_date",), "series": ts.AREA}


def series_tables(spark: SparkSession, target: str) -> VersionedTables:
    """The tables of a stored series: ``series``, ``county_days`` and ``copies``."""
    return VersionedTables(spark, target, _GROUPS)


def store_series(chain: CaseChain, target: str) -> None:
    """Store the gap-filled series of every area, and what later refreshes compare with."""
    series_tables(chain.spark, target).replace({
        "copies": (chain.accepted_files, None), "county_days": (chain.county_cases, None), "series": (chain.filled, None)})


def _republished_dates(chain: CaseChain, known: DataFrame) -> list:
    """Dates of the daily feed's part of the series whose files are not the ``known`` copies."""
    now = chain.accepted_files.select("file_path", "fetched_at", "file_date")
    known = known.select("file_path", "fetched_at", "file_date")
    changed = now.exceptAll(known).unionByName(known.exceptAll(now))
    dates = changed.filter(F.col("file_date") >= F.lit(chain.cutover).cast("date")).select("file_date").distinct()
    return sorted(row["file_date"] for row in dates.collect())


def _changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``keys`` that only one side has or whose cases or deaths differ."""
    counts = ("cases", "deaths")
    side = lambda rows, name: rows.select(*keys, F.lit(True).alias(name), *(F.col(c).alias(f"{name}_{c}") for c in counts))
    both = side(before, "old").join(side(after, "new"), keys, "full")
    same = F.lit(True)
    for c in counts:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *keys, "change", *(f"{name}_{c}" for c in counts for name in ("old", "new")))


def _areas_of(fips: DataFrame, members: DataFrame) -> DataFrame:
    """The counties with a code in ``fips``, and the metros they belong to."""
    counties = fips.select(F.lit("county").alias("area_kind"), F.col("fips").alias("geoid"))
    metros = members.join(fips.select(F.col("fips").alias("fips_stcou")), "fips_stcou", "left_semi").select(
        F.lit("metro").alias("area_kind"), F.col("cbsa").cast("string").alias("geoid"))
    return counties.unionByName(metros).distinct()


def refresh_series(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Apply new copies of daily files in ``folder`` to the series at ``target``; return the changed counts.

    One row per area and date that was added, removed or has other cases or deaths, filled
    dates included.  Afterwards the series is the one a whole rebuild gives.  Areas that no
    difference reaches are not rewritten, unless a report date appears or vanishes: then every
    area's calendar changes.  A second run over the same copies finds nothing to do.
    """
    chain, tables = CaseChain(spark, folder), series_tables(spark, target)
    dates, before = _republished_dates(chain, tables.read("copies")), tables.read("series")
    if not dates:
        return _changes(before.limit(0), before.limit(0), [*AREA, "file_date"])
    records = daily_reports.parse_records(chain.report_lines, stored(
        chain.accepted_files.filter(F.col("file_date").isin(dates)), "republished-files"))
    rows = daily_reports.apply_corrections(daily_reports.typed_rows(
        daily_reports.with_key_resolution(records, chain.key_rules)), chain.corrections)
    days = stored(geography.cases_by_county_day(
        geography.splice_sources(rows, chain.series_rows.limit(0), chain.cutover)), "republished-days")
    known = tables.read("county_days")
    republished = F.col("file_date").isin(dates)
    counties = stored(_changes(known.filter(republished), days, ["fips", "file_date"]).select("fips").distinct(), "changed-counties")

    chain.county_cases = known.filter(~republished).unionByName(days)
    calendar = stored(chain.full_calendar, "calendar")
    old_dates, new_dates = before.select("file_date").distinct(), calendar.select("file_date")
    same_dates = old_dates.exceptAll(new_dates).unionByName(new_dates.exceptAll(old_dates)).isEmpty()
    after = chain.area_daily
    if same_dates:
        areas = broadcast_if_small(_areas_of(counties, chain.members))
        before, after = before.join(areas, AREA, "left_semi"), after.join(areas, AREA, "left_semi")
    after = stored(ts.fill_gaps(after, calendar), "refreshed-series")
    changes = stored(_changes(before, after, [*AREA, "file_date"]), "series-changes")
    touched = before.select(*AREA).unionByName(after.select(*AREA)).distinct()
    tables.replace({"copies": (chain.accepted_files, None), "series": (after, stored(touched, "touched-areas")),
                    "county_days": (days, spark.createDataFrame([(d,) for d in dates], "file_date date"))})
    return changes
