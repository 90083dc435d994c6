"""Stored-table jobs: load daily files by date, backfill dates, and add the
newest date of the series feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from caseatlas.session import stored
from caseatlas.sinks.tables import read_table, replace_dates, write_table
from caseatlas.sources import county_series, daily_reports

DAILY_SCHEMA = T.StructType([
    T.StructField("file_date", T.DateType()), T.StructField("fips", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()), T.StructField("lat", T.StringType()),
    T.StructField("long", T.StringType()), T.StructField("last_update", T.TimestampNTZType()),
    T.StructField("cases", T.LongType()), T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()), T.StructField("active", T.LongType()),
    T.StructField("combined_key", T.StringType()),
])
SERIES_SCHEMA = T.StructType([
    T.StructField("file_date", T.DateType()), T.StructField("county_name", T.StringType()),
    T.StructField("state_name", T.StringType()), T.StructField("fips", T.StringType()),
    T.StructField("cases", T.LongType()), T.StructField("deaths", T.LongType()),
])


def read_stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A date-partitioned stored table in its column order (empty when absent)."""
    return read_table(spark, target, schema).select(*schema.fieldNames())


def _chosen(files: DataFrame, dates=None, start=None, end=None) -> DataFrame:
    if dates is not None:
        wanted = [dt.date.fromisoformat(str(d)) if not isinstance(d, dt.date) else d for d in dates]
        files = files.filter(F.col("file_date").isin(wanted))
    if start is not None:
        files = files.filter(F.col("file_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        files = files.filter(F.col("file_date") <= F.lit(str(end)).cast("date"))
    return files


def load_daily_reports(spark: SparkSession, lines: DataFrame, key_rules: DataFrame, target: str,
                       dates=None, start=None, end=None) -> list:
    """Parse the accepted latest file copies and replace their dates in ``target``.

    Headers are validated first: files with an unknown header are left out
    and never touch the table.  ``dates`` or the inclusive ``start``-``end``
    range restrict the load; a chosen date whose accepted files hold no
    records ends empty, and a date with no accepted file keeps its rows.
    Returns the dates loaded.  Rerunning leaves the same table.
    """
    files = _chosen(daily_reports.accepted_files(lines), dates, start, end).persist()
    per_date = (files.filter(F.col("file_date").isNotNull()).groupBy("file_date")
                .agg(F.sum("records").alias("records")).collect())
    loaded = sorted(r["file_date"] for r in per_date)
    with_rows = [r["file_date"] for r in per_date if r["records"] > 0]
    rows = daily_reports.typed_rows(daily_reports.with_key_resolution(
        daily_reports.parse_records(lines, files), key_rules))
    replace_dates(spark, rows, target, loaded, dates_with_rows=with_rows,
                  largest_date=max([r["records"] for r in per_date], default=0))
    files.unpersist()
    return loaded


def load_report_folder(spark: SparkSession, source: str, key_rules: DataFrame, target: str) -> DataFrame:
    """Load daily ``.csv`` files, one file or a folder of them, and replace their dates in ``target``.

    Files of one date add up.  Returns the files that loaded nothing because their header
    is unknown, with that header.
    """
    lines = stored(daily_reports.read_report_folder(spark, source), "report-text")
    load_daily_reports(spark, lines, key_rules, target)
    return daily_reports.check_headers(lines).filter(~F.col("accepted")).select("file_path", "header", "records")


def backfill(spark: SparkSession, lines: DataFrame, key_rules: DataFrame, target: str,
             dates=None, start=None, end=None) -> list:
    """Reload a list of dates or an inclusive range in one job; other dates stay."""
    if dates is None and start is None and end is None:
        raise ValueError("name the dates to reload, or a start and end date")
    return load_daily_reports(spark, lines, key_rules, target, dates, start, end)


def load_county_series(spark: SparkSession, series: DataFrame, key_rules: DataFrame, target: str) -> None:
    """Full refresh of the stored series feed."""
    rows = county_series.county_series_rows(series, key_rules)
    write_table(rows.hint("rebalance", "file_date"), target, "overwrite", partition_by=["file_date"])


def load_latest_series_date(spark: SparkSession, series: DataFrame, key_rules: DataFrame, target: str,
                            clean: bool = False, reload: bool = False) -> str:
    """Add the feed's newest date to ``target``; returns what was done.

    ``clean`` replaces the whole table.  Otherwise the newest date is the
    largest ``file_date`` of the feed (not its last line); it is skipped
    when the table already holds it, unless ``reload`` is set, and only that
    date is replaced.
    """
    if clean:
        load_county_series(spark, series, key_rules, target)
        return "clean"
    rows = county_series.county_series_rows(series, key_rules)
    newest = rows.agg(F.max("file_date").alias("d")).first()["d"]
    if newest is None:
        return "empty"
    present = read_stored(spark, target, SERIES_SCHEMA).filter(F.col("file_date") == F.lit(newest)).limit(1).count() > 0
    if present and not reload:
        return "skipped"
    replace_dates(spark, rows.filter(F.col("file_date") == F.lit(newest)), target, [newest])
    return "loaded"
