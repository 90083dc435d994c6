"""Audits of daily files before they are loaded, many file dates per job.

The batch of a file date D is the US records of D's accepted latest file
copies in layouts 3-5, with keys resolved but not yet trusted.  History is
the loaded daily table: for each census county, its latest date before D
with cases above 0.

Absent counties are looked for among those that had reported cases before.
The dates on which such a county did not appear are generated from the gaps
between the dates on which it did (``explode(sequence)`` over batch positions),
so the work is proportional to the findings rather than to every (date, county)
pair; the others are only counted.  The as-of lookup of the last positive report
is a window per county ordered by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.functions.parsing import strict_count
from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.rules import EXEMPT_CODE_RANGE, PLACEHOLDER_FIPS, allowed_absent, daily_overrides, ignored_codes


def review_batch(resolved_records: DataFrame) -> DataFrame:
    """US records of layouts 3-5 with ``unresolved`` and ``repaired_fips``."""
    return resolved_records.filter((F.col("layout") >= 3) & (F.col("country") == "US"))


def batch_calendar(files: DataFrame) -> DataFrame:
    """Dates with an accepted layout 3-5 file, numbered oldest first from 0.

    One row per file date, so ordering it in one partition is cheap.
    """
    dates = files.filter(F.col("layout") >= 3).select("file_date").distinct()
    return dates.select("file_date", (F.row_number().over(Window.orderBy("file_date")) - 1)
                        .cast("int").alias("batch_pos"))


def census_keys(census: DataFrame) -> DataFrame:
    return census.select("fips", "state", "county")


def matched_pairs(batch: DataFrame, census: DataFrame) -> DataFrame:
    """Distinct (file_date, fips) of resolved batch records whose code is a census code.

    Pairs are made distinct before the census lookup, so a code shared by
    many records is collapsed map-side and never skews the join.
    """
    resolved = batch.filter(~F.col("unresolved")).select("file_date", F.col("repaired_fips").alias("fips"))
    return resolved.distinct().join(census.select("fips"), "fips", "left_semi")


def positive_history(daily_rows: DataFrame, census: DataFrame) -> DataFrame:
    """(fips, file_date, cases): the largest positive US count per census county and date.

    The maximum is taken before the census lookup, which filters on the
    grouping key only, so the join sees one row per code and date.
    """
    pos = daily_rows.filter((F.col("country") == "US") & (F.col("cases") > 0))
    return (pos.groupBy("fips", "file_date").agg(F.max("cases").alias("cases"))
            .join(census.select("fips"), "fips", "left_semi"))


def _first_positions(positives: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per county with a positive report, the first batch date after its first one, as a position.

    Few distinct dates are put in order, whatever the number of counties.
    """
    first = positives.groupBy("fips").agg(F.min("file_date").alias("file_date"))
    days = calendar.select("file_date", "batch_pos").unionByName(
        first.select("file_date", F.lit(None).cast("int").alias("batch_pos")).distinct())
    passed = F.max("batch_pos").over(Window.orderBy("file_date").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    starts = days.select("file_date", F.coalesce(passed + 1, F.lit(0)).alias("start")).distinct()
    return first.join(broadcast_if_small(starts), "file_date").select("fips", "start")


def absent_after_cases(matched: DataFrame, positives: DataFrame, calendar: DataFrame, size: int) -> DataFrame:
    """(file_date, fips) for every batch date on which a county that had reported cases before was not matched.

    Counties without a positive report never have such a date, so no row is made for them.
    """
    cal = broadcast_if_small(calendar)
    starts = _first_positions(positives, calendar)
    mp = matched.join(cal, "file_date").select("fips", "batch_pos")
    w = Window.partitionBy("fips").orderBy("batch_pos")
    before = mp.select("fips", F.coalesce(F.lag("batch_pos").over(w) + 1, F.lit(0)).alias("lo"),
                       (F.col("batch_pos") - 1).alias("hi"))
    after = starts.select("fips").join(mp.groupBy("fips").agg(F.max("batch_pos").alias("last")), "fips", "left").select(
        "fips", F.coalesce(F.col("last") + 1, F.lit(0)).alias("lo"), F.lit(size - 1).alias("hi"))
    gaps = before.filter("lo <= hi").unionByName(after).join(starts, "fips").select(
        "fips", F.greatest("lo", "start").alias("lo"), "hi").filter("lo <= hi")
    return gaps.select("fips", F.explode(F.sequence("lo", "hi")).alias("batch_pos")).join(cal, "batch_pos").select("file_date", "fips")


def with_last_positive(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``last_date`` and ``last_cases``: the latest positive report strictly before each date."""
    asks = pairs.select("fips", "file_date", F.lit(0).alias("_kind"),
                        F.lit(None).cast("bigint").alias("cases"))
    facts = history.select("fips", "file_date", F.lit(1).alias("_kind"), "cases")
    w = (Window.partitionBy("fips").orderBy("file_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = F.last(F.when(F.col("_kind") == 1, F.struct(F.col("file_date").alias("d"), "cases")),
                  ignorenulls=True).over(w)
    both = asks.unionByName(facts).withColumn("_last", seen)
    return (both.filter(F.col("_kind") == 0)
            .select("file_date", "fips", F.col("_last.d").alias("last_date"),
                    F.col("_last.cases").alias("last_cases")))


def unresolved_keys(batch: DataFrame) -> DataFrame:
    """Per date, distinct (state, county, fips) of records no override resolves."""
    return (batch.filter(F.col("unresolved"))
            .groupBy("file_date", "state", "county", "fips").agg(F.count(F.lit(1)).alias("rows")))


def unknown_keys(batch: DataFrame, census: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Per date, repaired codes absent from the census and not excused by a rule or the
    exempt text range."""
    lo, hi = EXEMPT_CODE_RANGE
    rows = (batch.filter(~F.col("unresolved"))
            .select("file_date", F.col("repaired_fips").alias("fips"), "state", "county")
            .filter(~F.col("fips").between(lo, hi)))
    # Counted first: the lookups filter on the grouping key, and a code shared
    # by many records reaches them as one row per date and name.
    counted = rows.groupBy("file_date", "fips", "state", "county").agg(F.count(F.lit(1)).alias("rows"))
    return (counted.join(census.select("fips"), "fips", "left_anti")
            .join(broadcast_if_small(ignored_codes(key_rules)), "fips", "left_anti")
            .select("file_date", "fips", "state", "county", "rows"))


def dropped_counties(absent_hist: DataFrame, census: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Census counties absent on a date after reporting cases before, unless allowed."""
    rows = absent_hist.join(broadcast_if_small(allowed_absent(key_rules)), "fips", "left_anti")
    return rows.join(census_keys(census), "fips").select(
        "file_date", "fips", "state", "county", "last_date", "last_cases")


def _per_date(dates: DataFrame, rows, schema: str) -> DataFrame:
    """Every date paired with every row of a short rule list (at most a few dozen).

    ``rows`` are tuples matching the ``schema`` names; the list comes from a
    fixed rule table, so it rides along as a literal array.
    """
    names = [part.split()[0] for part in schema.split(",")]
    rows = list(rows)
    if not rows:
        empty = dates.sparkSession.createDataFrame([], f"file_date date, {schema}")
        return empty
    entries = F.array(*[F.struct(*[F.lit(v).cast("string").alias(n) for n, v in zip(names, row)])
                        for row in rows])
    return dates.select("file_date", F.inline(entries))


def stale_allowlist(dates: DataFrame, matched: DataFrame, absent_hist: DataFrame, census: DataFrame,
                    key_rules: DataFrame) -> DataFrame:
    """Allowed-absence entries that excused nothing on a date, with the reason."""
    allowed = allowed_absent(key_rules)
    listed = allowed.join(census.select("fips", F.lit(True).alias("known")).distinct(), "fips", "left").collect()
    every_date = lambda known: _per_date(dates, [(r["fips"],) for r in listed if bool(r["known"]) == known], "fips string")
    not_in = every_date(False).withColumn("reason", F.lit("not_in_census"))
    present = (matched.join(broadcast_if_small(allowed), "fips", "left_semi")
               .select("file_date", "fips", F.lit("present").alias("reason")))
    seen = matched.select("file_date", "fips").unionByName(absent_hist.select("file_date", "fips"))
    never = (every_date(True).join(seen, ["file_date", "fips"], "left_anti")
             .withColumn("reason", F.lit("never_had_cases")))
    return not_in.unionByName(present).unionByName(never)


def unused_overrides(dates: DataFrame, batch: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Per date, daily overrides that no blank or placeholder record needed."""
    rules = [(r["state"], r["county"]) for r in daily_overrides(key_rules).select("state", "county").collect()]
    pairs = _per_date(dates, rules, "state string, county string")
    placeholder = F.col("fips").isNull() | (F.col("fips") == PLACEHOLDER_FIPS)
    used = (batch.filter(placeholder)
            .select("file_date", "state", F.coalesce("county", F.lit("")).alias("county")).distinct())
    return pairs.join(used, ["file_date", "state", "county"], "left_anti")


def unexpected_recovered(batch: DataFrame) -> DataFrame:
    """Batch records whose strictly parsed recoveries are above 0."""
    recovered = strict_count(F.col("recovered_text"))
    return (batch.withColumn("recovered", recovered).filter(F.col("recovered") > 0)
            .select("file_date", F.when(~F.col("unresolved"), F.col("repaired_fips")).alias("fips"),
                    "state", "county", "recovered"))


def review_summary(dates: DataFrame, batch: DataFrame, census: DataFrame,
                   absent_hist: DataFrame, n_census: int) -> DataFrame:
    """Per date: census keys, matched records and keys, unpadded codes and absent
    keys that never had cases."""
    resolved = batch.filter(~F.col("unresolved"))
    # Records are counted per code before the census lookup, so the join sees
    # one row per date and code however many records share it.
    per_key = resolved.groupBy("file_date", "repaired_fips").agg(F.count(F.lit(1)).alias("_rows"))
    in_census = per_key.join(census.select(F.col("fips").alias("repaired_fips")), "repaired_fips",
                             "left_semi")
    matched = in_census.groupBy("file_date").agg(
        F.sum("_rows").alias("matched_rows"),
        F.count("repaired_fips").alias("matched_keys"))
    unpadded = resolved.groupBy("file_date").agg(F.count_if(F.length("fips") == 4).alias("unpadded"))
    absent = absent_hist.groupBy("file_date").agg(F.count(F.lit(1)).alias("absent_with_cases"))
    out = dates.select("file_date").join(matched, "file_date", "left").join(
        unpadded, "file_date", "left").join(absent, "file_date", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_date", F.lit(n_census).cast("bigint").alias("census_keys"),
        F.coalesce("matched_rows", zero).alias("matched_rows"),
        F.coalesce("matched_keys", zero).alias("matched_keys"),
        F.coalesce("unpadded", zero).alias("unpadded"),
        (F.lit(n_census) - F.coalesce("matched_keys", zero) - F.coalesce("absent_with_cases", zero))
        .cast("bigint").alias("absent_without_cases"))


def last_positive_report(census: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Per census row, its latest positive US report date and the largest count that day."""
    latest = (positive_history(daily_rows, census)
              .groupBy("fips").agg(F.max(F.struct("file_date", "cases")).alias("_l")))
    return census.join(latest, "fips", "left").select(
        "fips", "state", "county", (F.col("county_num") == 0).alias("is_state"),
        F.col("_l.file_date").alias("last_date"), F.col("_l.cases").alias("last_cases"))


def load_profile(daily_rows: DataFrame) -> DataFrame:
    """Rows per loaded date and the latest loaded date (one row per date)."""
    per_date = daily_rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.withColumn("latest_file_date", F.max("file_date").over(Window.partitionBy()))


def orphan_keys(child: DataFrame, parent: DataFrame, on) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(*on).distinct(), list(on), "left_anti")
