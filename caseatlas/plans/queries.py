"""Finished jobs over a folder of raw tables, one function per result.

Every function takes ``(spark, folder)`` plus keyword parameters and returns
a DataFrame.  Functions that store results write under ``target`` or, when
none is given, under a fresh folder in the session's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas import rules
from caseatlas.operators import geography, growth, ranking, reconciliation
from caseatlas.operators import series as ts
from caseatlas.operators.ratios import DISPLAY_RATIOS, NET_RATIOS, DEFAULT_METRICS, with_display_ratios, with_metrics
from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.plans.chain import CaseChain
from caseatlas.session import fresh_folder
from caseatlas.sinks.tables import replace_stacked, replace_whole
from caseatlas.sources import census, daily_reports, features, labor

AREA = list(ts.AREA)


# Loads ------------------------------------------------------------------
def report_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header, layout and record count of every daily file copy."""
    return daily_reports.check_headers(CaseChain(spark, folder).report_lines)


def daily_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, key-repaired rows of every accepted daily file (latest copies)."""
    return CaseChain(spark, folder).daily_rows


def case_corrections(spark: SparkSession, folder: str, patches=rules.DEFAULT_CORRECTIONS) -> DataFrame:
    """Daily rows with the manual corrections applied."""
    return daily_reports.apply_corrections(CaseChain(spark, folder).daily_rows, patches)


def _replaced(spark: SparkSession, name: str, rows: DataFrame, target: str | None) -> DataFrame:
    """Replace the whole table at ``target`` (by default a fresh folder) and return it."""
    return replace_whole(rows, target or fresh_folder(spark, name))


def county_series_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the county series feed with strict counts and code overrides."""
    return _replaced(spark, "county-series", CaseChain(spark, folder).series_rows, target)


def census_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store census county and state-total rows with 5-character codes."""
    return _replaced(spark, "census", CaseChain(spark, folder).census, target)


def state_code_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 2-digit state codes and names of the census."""
    return CaseChain(spark, folder).state_codes


def metro_hierarchy_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the metro, division and both membership tables, one folder each under
    ``target``; returned stacked.  An unknown area type leaves the old tables as they are."""
    chain = CaseChain(spark, folder)
    rows = chain.materialize("metro-rows", census.metro_hierarchy(chain.delineation))
    return replace_stacked(rows, target or fresh_folder(spark, "metro-hierarchy"),
                           ("census_msa", "census_mdiv", "census_msa_counties", "census_mdiv_counties"))


def hospital_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the typed hospital capacity list."""
    return _replaced(spark, "hospitals", CaseChain(spark, folder).hospitals, target)


def labor_area_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store labor areas and their county bridge, one folder each under ``target``; returned stacked."""
    chain = CaseChain(spark, folder)
    rows = chain.materialize("labor-rows", labor.labor_area_tables(chain.labor_sheet))
    return replace_stacked(rows, target or fresh_folder(spark, "labor-areas"), ("bls_areas", "bls_area_counties"))


def town_share_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store town shares with census state codes; an unknown state name stops the job
    before the old table is touched."""
    chain = CaseChain(spark, folder)
    rows = labor.town_share_rows(chain.raw("town_shares"), chain.state_codes, check=True)
    return _replaced(spark, "town-shares", rows, target)


def employment_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store employment by labor area and occupation, suppressed counts NULL."""
    return _replaced(spark, "employment", CaseChain(spark, folder).employment, target)


def area_shape_load(spark: SparkSession, folder: str) -> DataFrame:
    """Area GeoJSON features with outlines flagged."""
    return CaseChain(spark, folder).shapes.drop("feature")


# Capacity and area by day ------------------------------------------------
def county_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).county_capacity


def metro_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).metro_capacity


def spliced_cases(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).spliced


def county_daily(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).county_daily


def metro_daily(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).metro_daily


def area_daily(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).area_daily


def metro_drilldown(spark: SparkSession, folder: str, cbsa_codes=None) -> DataFrame:
    """Member counties of chosen metros with daily rows; all metros when none are named."""
    chain = CaseChain(spark, folder)
    return geography.metro_drilldown(chain.metros, chain.members, chain.spliced, cbsa_codes)


# Series -----------------------------------------------------------------
def report_calendar(spark: SparkSession, folder: str, max_history: int | None = rules.MAX_HISTORY) -> DataFrame:
    return ts.report_calendar(CaseChain(spark, folder).area_daily, max_history)


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).filled


def clamped_increases(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).increases.select(*AREA, "file_date", "increase", "deaths_increase")


def signed_increases(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).increases.select(
        *AREA, "file_date", F.col("signed_increase").alias("increase"),
        F.col("signed_deaths_increase").alias("deaths_increase"))


def weekly_averages(spark: SparkSession, folder: str, zero_before_gap: bool = True) -> DataFrame:
    s = ts.with_weekly_averages(CaseChain(spark, folder).increases, zero_before_gap)
    return s.select(*AREA, "file_date", "current_week_avg", "prior_week_avg")


def weekly_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change with increases before a gap counted as 0, as published."""
    return CaseChain(spark, folder).rate_change(zero_before_gap=True)


def weekly_rate_change_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change with the arithmetically correct increases."""
    return CaseChain(spark, folder).rate_change(zero_before_gap=False)


def trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.functions.numeric import trend_band
    rows = CaseChain(spark, folder).rate_change(zero_before_gap=True)
    return rows.withColumn("band", trend_band("new_rate_change"))


def display_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).display.select(*AREA, "file_date", *DISPLAY_RATIOS)


def net_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return CaseChain(spark, folder).net.select(*AREA, "file_date", *NET_RATIOS)


def custom_metrics(spark: SparkSession, folder: str, specs=DEFAULT_METRICS) -> DataFrame:
    """The area series with declared metrics added (the map's computed fields by default)."""
    out = with_metrics(CaseChain(spark, folder).filled, specs)
    return out.select(*AREA, "file_date", "cases", "deaths", "population", "staffed_beds", "icu_beds",
                      *[spec.name for spec in specs])


def growth_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Growth rate of daily new cases per area over days since its first report."""
    s = CaseChain(spark, folder).increases
    first = F.min("file_date").over(ts.by_area())
    points = s.select(*AREA, F.datediff("file_date", first).alias("t"), F.col("increase").alias("n"))
    return growth.growth_rate(points, AREA)


def recent_increases(spark: SparkSession, folder: str, date=None, n: int = rules.RECENT_INCREASES) -> DataFrame:
    chain = CaseChain(spark, folder)
    day = date if date is not None else chain.newest_date()
    position = chain.position_of(day)
    size = chain.calendar_size()
    if position is None:
        return chain.increases.limit(0).select(
            *AREA, "file_date", F.array().cast("array<bigint>").alias("increases"),
            F.lit(None).cast("bigint").alias("max_increase"),
            F.array().cast("array<double>").alias("increases_per_10k"))
    return ts.recent_increases(chain.increases, position, size, n)


def area_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per area and seven-day week, with the change in the daily mean of
    new cases since the week before.  The newest week ends on the newest report date."""
    chain = CaseChain(spark, folder)
    return ts.weekly_report(chain.increases, chain.newest_date())


# Bounds, packing and export ----------------------------------------------
def _retained(chain: CaseChain, df: DataFrame) -> DataFrame:
    return df.filter(F.col("position") <= chain.max_history)


# Snapshot and rankings --------------------------------------------------
def _snapshot(chain: CaseChain, date=None, offset: int = 0) -> DataFrame:
    day = date if date is not None else chain.date_at(offset)
    return ranking.snapshot_at(chain.display, day)


def snapshot_on_date(spark: SparkSession, folder: str, date=None, offset: int = 0) -> DataFrame:
    return _snapshot(CaseChain(spark, folder), date, offset)


def selected_areas(spark: SparkSession, folder: str, ids=None, date=None, offset: int = 0) -> DataFrame:
    """Snapshot rows of a user list of area ids, valid lists only.

    With no list given, the list is every area id of the snapshot in text
    order, and positions are computed without bringing it to the driver.
    """
    chain = CaseChain(spark, folder)
    snap = _snapshot(chain, date, offset)
    if ids is None:
        return ranking.select_every_area(snap)
    return ranking.select_areas(snap, ids)


def top_areas(spark: SparkSession, folder: str, metric: str = "increase_per_10k_people", date=None,
              n: int = rules.TOP_N, largest: bool = True) -> DataFrame:
    snap = _snapshot(CaseChain(spark, folder), date)
    return ranking.top_areas(snap, metric, n, largest).select(
        "rank", "area_kind", "geoid", "area_name", "value")


def top_increase_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 areas with the most new cases per 10,000 people on the newest date.

    New cases need the newest two dates alone, so the series is not stored, and no older date
    reaches the ranking.
    """
    chain = CaseChain(spark, folder)
    recent = ts.fill_gaps(chain.area_daily, chain.full_calendar).filter(F.col("position") <= 1)
    newest = with_display_ratios(ts.with_increases(recent)).filter(F.col("position") == 0).withColumn(
        "increase", F.col("signed_increase"))
    return ranking.top_areas(newest, "increase_per_10k_people", rules.TOP_N, True).select(
        "rank", "area_kind", "geoid", "area_name", "file_date", "increase", "population",
        "increase_per_10k_people").orderBy("rank")


def weekly_trend_ranking(spark: SparkSession, folder: str, date=None, n: int = rules.TOP_N) -> DataFrame:
    from caseatlas.functions.numeric import trend_band
    snap = _snapshot(CaseChain(spark, folder), date)
    return ranking.top_areas(snap, "new_rate_change", n, True).select(
        "rank", "area_kind", "geoid", "area_name", "new_rate_change",
        trend_band("new_rate_change").alias("band")).orderBy("rank")


def comparison_report(spark: SparkSession, folder: str, ids=None, metric: str = "increase_per_10k_people",
                      date=None, n: int = rules.TOP_N, largest: bool = True) -> DataFrame:
    """The 13-column comparison table for the selected areas or the top ranked ones."""
    snap = _snapshot(CaseChain(spark, folder), date)
    if ids is not None and ranking.valid_ids(ids):
        rows = ranking.select_areas(snap, ids).withColumn("rank", (F.col("position") + 1).cast("int"))
    else:
        rows = ranking.top_areas(snap, metric, n, largest)
    return rows.withColumn("area", F.col("area_name")).select(
        "rank", "area_kind", "geoid", *ranking.REPORT_COLUMNS).orderBy("rank", "area_kind", "geoid")


# Audits ------------------------------------------------------------------
class ReviewInputs:
    """Shared pieces of the pre-load review of daily files.

    ``lines`` are raw report lines, ``history`` the loaded daily rows that
    earlier reports are looked up in (by default the lines' own).  ``files`` and
    ``records`` are the accepted copies and resolved records when already at hand.
    """

    def __init__(self, lines: DataFrame, key_rules: DataFrame, census_rows: DataFrame,
                 history: DataFrame | None, files: DataFrame | None = None, records: DataFrame | None = None):
        from caseatlas.operators import audit
        self.key_rules = key_rules
        self.files = daily_reports.accepted_files(lines) if files is None else files
        if records is None:
            records = daily_reports.with_key_resolution(daily_reports.parse_records(lines, self.files), key_rules)
        history = daily_reports.typed_rows(records) if history is None else history
        self.batch = audit.review_batch(records)
        self.calendar = audit.batch_calendar(self.files)
        self.dates = self.calendar.select("file_date")
        self.census = census_rows
        self.positives = audit.positive_history(history, self.census)
        self.matched = audit.matched_pairs(self.batch, self.census)
        self._absent = None

    def persist(self) -> "ReviewInputs":
        """Keep the accepted files, matched keys, positive reports and absent counties for
        reuse by every finding table; for one batch of dates, not a whole history.

        The records are the widest part: a caller that has them persists them itself."""
        self.files = self.files.persist()
        self.matched = self.matched.persist()
        self.positives = self.positives.persist()
        self._absent = self.absent().persist()
        return self

    def release(self) -> None:
        for df in (self._absent, self.positives, self.matched, self.files):
            if df is not None:
                df.unpersist()

    @classmethod
    def of(cls, chain: CaseChain) -> "ReviewInputs":
        return cls(chain.report_lines, chain.key_rules, chain.census, None, chain.accepted_files,
                   chain.daily_records)

    def absent(self) -> DataFrame:
        """Counties missing on a date after they had reported cases, with their last such report."""
        from caseatlas.operators import audit
        if self._absent is None:
            size = self.calendar.count()
            pairs = audit.absent_after_cases(self.matched, self.positives, self.calendar, size)
            self._absent = audit.with_last_positive(pairs, self.positives)
        return self._absent

    def findings(self) -> dict[str, DataFrame]:
        """Every finding table of the review, keyed by name."""
        from caseatlas.operators import audit
        absent, census, rules = self.absent(), self.census, self.key_rules
        return {
            "review_summary": audit.review_summary(self.dates, self.batch, census, absent, census.count()),
            "unresolved_keys": audit.unresolved_keys(self.batch),
            "unknown_keys": audit.unknown_keys(self.batch, census, rules),
            "dropped_counties": audit.dropped_counties(absent, census, rules),
            "stale_allowlist": audit.stale_allowlist(self.dates, self.matched, absent, census, rules),
            "unused_overrides": audit.unused_overrides(self.dates, self.batch, rules),
            "unexpected_recovered": audit.unexpected_recovered(self.batch),
        }


def last_positive_report(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    return audit.last_positive_report(chain.census, chain.daily_rows)


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    return audit.load_profile(CaseChain(spark, folder).daily_rows)


def unresolved_keys(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    return audit.unresolved_keys(ReviewInputs.of(CaseChain(spark, folder)).batch)


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    return audit.unknown_keys(ReviewInputs.of(chain).batch, chain.census, chain.key_rules)


def dropped_counties(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    review = ReviewInputs.of(chain)
    return audit.dropped_counties(review.absent(), chain.census, chain.key_rules)


def stale_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    r = ReviewInputs.of(chain)
    return audit.stale_allowlist(r.dates, r.matched, r.absent(), chain.census, chain.key_rules)


def unused_overrides(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    r = ReviewInputs.of(chain)
    return audit.unused_overrides(r.dates, r.batch, chain.key_rules)


def unexpected_recovered(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    return audit.unexpected_recovered(ReviewInputs.of(CaseChain(spark, folder)).batch)


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    from caseatlas.operators import audit
    chain = CaseChain(spark, folder)
    r = ReviewInputs.of(chain)
    return audit.review_summary(r.dates, r.batch, chain.census, r.absent(), chain.census.count())


def review_table(findings: dict[str, DataFrame]) -> DataFrame:
    """One row per file date: summary counts and the size of every finding table."""
    def count(name, alias, total=None):
        df = findings[name]
        agg = F.sum(total) if total else F.count(F.lit(1))
        return df.groupBy("file_date").agg(agg.cast("bigint").alias(alias))
    out = findings["review_summary"]
    for name, alias, total in (("unresolved_keys", "unresolved", "rows"), ("unknown_keys", "unknown", "rows"),
                               ("dropped_counties", "dropped", None),
                               ("stale_allowlist", "stale_allowances", None),
                               ("unused_overrides", "unused_overrides", None),
                               ("unexpected_recovered", "unexpected_recovered", None)):
        out = out.join(count(name, alias, total), "file_date", "left")
    zero = F.lit(0).cast("bigint")
    extra = ("unresolved", "unknown", "dropped", "stale_allowances", "unused_overrides", "unexpected_recovered")
    return out.select("file_date", "census_keys", "matched_rows", "matched_keys", "unpadded",
                      "absent_without_cases", *[F.coalesce(c, zero).alias(c) for c in extra])


def daily_report_review(spark: SparkSession, folder: str, findings_folder: str | None = None) -> DataFrame:
    """Audit every daily file date in one job, store each finding table by file
    date, and return one summary row per date."""
    from caseatlas.sinks.tables import write_by_date
    findings = ReviewInputs.of(CaseChain(spark, folder)).findings()
    root = findings_folder or fresh_folder(spark, "daily-review")
    for name, df in findings.items():
        write_by_date(df, f"{root.rstrip('/')}/{name}")
    stored = {name: spark.read.schema(df.schema).parquet(f"{root.rstrip('/')}/{name}")
              for name, df in findings.items()}
    return review_table(stored)


# Export comparison -------------------------------------------------------
def _sides(spark: SparkSession, folder: str, left: str | None, right: str | None):
    from caseatlas.operators import diff
    published = CaseChain(spark, folder).raw("published_features")
    if left is None or right is None:
        first, last = diff.default_sides(published)
        left, right = left or first, right or last
    return diff, diff.feature_rows(published, left), diff.feature_rows(published, right)


def feature_key_diff(spark: SparkSession, folder: str, left: str | None = None, right: str | None = None) -> DataFrame:
    diff, lf, rf = _sides(spark, folder, left, right)
    return diff.key_diff(lf, rf)


def feature_property_diff(spark: SparkSession, folder: str, left: str | None = None,
                          right: str | None = None) -> DataFrame:
    diff, lf, rf = _sides(spark, folder, left, right)
    return diff.property_diff(lf, rf)


def feature_diff_summary(spark: SparkSession, folder: str, left: str | None = None,
                         right: str | None = None) -> DataFrame:
    diff, lf, rf = _sides(spark, folder, left, right)
    return diff.diff_summary(lf, rf)


def export_diff(spark: SparkSession, folder: str, left: str | None = None,
                right: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(findings, six-count summary) of two exports."""
    diff, lf, rf = _sides(spark, folder, left, right)
    return diff.diff_report(lf, rf), diff.diff_summary(lf, rf)


def export_diff_report(spark: SparkSession, folder: str, left: str | None = None,
                       right: str | None = None, summary_target: str | None = None) -> DataFrame:
    """The findings of comparing two exports; their six counts are stored at ``summary_target``."""
    findings, summary = export_diff(spark, folder, left, right)
    replace_whole(summary, summary_target or fresh_folder(spark, "diff-summary"))
    return findings


def feature_outline_check(spark: SparkSession, folder: str) -> DataFrame:
    """State outlines, of the area shapes and of every map release, whose code is no census state code."""
    chain = CaseChain(spark, folder)
    shapes = chain.raw("area_shapes").select(F.lit("area_shapes").alias("source"), "line_no", "feature")
    releases = chain.raw("outline_releases").select(F.col("release").alias("source"), "line_no", "feature")
    return features.unknown_outlines(shapes.unionByName(releases), chain.state_codes)


# Comparisons between case sources -------------------------------------------
def feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both case feeds side by side per county code and date, before and after the cutover."""
    chain = CaseChain(spark, folder)
    return reconciliation.feed_comparison(chain.corrected_rows, chain.series_rows)


def state_case_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each state's reported cases reach the county and metro tables, per date."""
    chain = CaseChain(spark, folder)
    return reconciliation.state_case_attribution(chain.spliced, chain.census, chain.states, chain.metros, chain.members)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each republished daily file changed against its previous copy."""
    chain = CaseChain(spark, folder)
    copies = chain.materialize("report-copies", daily_reports.republished_copies(chain.report_lines))
    return reconciliation.report_revisions(chain.report_lines, chain.key_rules, copies)


def published_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of earlier map exports that today's series no longer shows."""
    chain = CaseChain(spark, folder)
    return reconciliation.published_restatements(chain.raw("published_features"), chain.full_calendar, chain.filled)


# Stored tables ------------------------------------------------------------
def daily_report_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load every accepted daily file into a date-partitioned table; return the table."""
    from caseatlas.plans.loads import DAILY_SCHEMA, load_daily_reports, read_stored
    chain = CaseChain(spark, folder)
    target = target or fresh_folder(spark, "daily-reports")
    load_daily_reports(spark, chain.report_lines, chain.key_rules, target)
    return read_stored(spark, target, DAILY_SCHEMA)
