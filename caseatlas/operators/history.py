"""What the daily files said at any time: versions of county totals, each with its span of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseatlas.functions.parsing import file_date_of_path
from caseatlas.rules import DISCARDED_CODE
from caseatlas.sources import daily_reports

_COUNTS = ("cases", "deaths")


def copy_spans(lines: DataFrame) -> DataFrame:
    """Accepted file copies with ``replaced``, the time the next copy of the file was fetched.

    A copy with an unknown header ends the span of the one before it, too.
    """
    later = Window.partitionBy("file_path").orderBy("fetched_at")
    return (daily_reports.file_copies(lines).withColumn("replaced", F.lead("fetched_at").over(later))
            .filter(F.col("layout").isNotNull())
            .select("file_path", "fetched_at", "layout", "replaced", file_date_of_path("file_path").alias("file_date")))


def of_a_county() -> Column:
    """Whether a daily row belongs to a US county code."""
    return F.coalesce((F.col("country") == "US") & ~F.col("fips").isin("", DISCARDED_CODE), F.lit(False))


def county_versions(lines: DataFrame, key_rules: DataFrame, copies: DataFrame) -> DataFrame:
    """Versions of every county's totals per file date, from the stored :func:`copy_spans`.

    Every record adds its counts when its copy is fetched and takes them back when the copy is
    replaced.  The changes are summed per county, date and time before they are put in order,
    so a window holds one row per time at which a date's files were fetched.  Neighbouring
    spans with the same numbers are one version.
    """
    records = daily_reports.with_key_resolution(daily_reports.parse_records(
        lines, copies, keep=("file_date", "layout", "fetched_at", "replaced")), key_rules)
    rows = daily_reports.typed_rows(records, "fetched_at", "replaced").filter(of_a_county())
    ends = F.array_compact(F.array(
        F.struct(F.col("fetched_at").alias("at"), F.lit(1).alias("sign")),
        F.when(F.col("replaced").isNotNull(), F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))))
    changes = rows.select("fips", "file_date", *_COUNTS, F.inline(ends)).groupBy("fips", "file_date", "at").agg(
        F.sum("sign").alias("rows"),
        *(F.sum(F.col("sign") * F.col(c)).alias(c) for c in _COUNTS),
        *(F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"{c}_known") for c in _COUNTS))
    in_order = Window.partitionBy("fips", "file_date").orderBy("at")
    total = lambda c: F.sum(c).over(in_order)
    standing = changes.select("fips", "file_date", "at", F.struct(
        (total("rows") > 0).alias("present"), *(F.when(total(f"{c}_known") > 0, total(c)).alias(c) for c in _COUNTS)).alias("now"))
    turns = standing.withColumn("before", F.lag("now").over(in_order)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return turns.withColumn("until", F.lead("at").over(in_order)).filter("now.present").select(
        "fips", "file_date", F.col("at").cast("timestamp_ntz").alias("known_from"),
        F.col("until").cast("timestamp_ntz").alias("known_until"), "now.cases", "now.deaths")


def known_at(versions: DataFrame, time: str | Column) -> DataFrame:
    """The totals (fips, file_date, cases, deaths) as they stood at ``time``."""
    at = (F.lit(time) if isinstance(time, str) else time).cast("timestamp_ntz")
    current = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))
    return versions.filter(current).select("fips", "file_date", *_COUNTS)
