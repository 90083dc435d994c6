"""Every county's newest totals, kept up to date while daily files arrive in any order.

The state is a small table of totals per county and file date.  Each micro-batch lands its
lines and replaces the state of just the dates it touches, from every copy of their files
landed so far.  So an old date may arrive late, an old copy after a newer one changes
nothing, and a batch that is replayed after a stop is not counted twice.  The board is
read from the state, never from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from caseatlas.operators.history import of_a_county
from caseatlas.operators.reconciliation import report_revisions
from caseatlas.session import stored
from caseatlas.sinks.tables import read_table, replace_dates
from caseatlas.sources import daily_reports
from caseatlas.streaming.landing import Landing

DAY_TOTALS = T.StructType([
    T.StructField("fips", T.StringType()), T.StructField("reported", T.BooleanType()),
    T.StructField("cases", T.LongType()), T.StructField("deaths", T.LongType()),
    T.StructField("revised", T.BooleanType()), T.StructField("file_date", T.DateType()),
])


def day_totals(lines: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Totals per county code and file date over the latest copies, and whether a copy revised them.

    A county that only earlier copies listed has a row that is revised but not ``reported``.
    """
    files = stored(daily_reports.accepted_files(lines), "board-files")
    rows = daily_reports.typed_rows(daily_reports.with_key_resolution(
        daily_reports.parse_records(lines, files), key_rules)).filter(of_a_county())
    copies = stored(daily_reports.republished_copies(lines), "board-copies")
    revisions = report_revisions(lines, key_rules, copies).filter(of_a_county())
    none = F.lit(None).cast("bigint")
    both = rows.select("fips", "file_date", F.lit(True).alias("reported"), "cases", "deaths", F.lit(False).alias("revised")).unionByName(
        revisions.select("fips", "file_date", F.lit(False).alias("reported"), none.alias("cases"), none.alias("deaths"), F.lit(True).alias("revised")))
    return both.groupBy("fips", "file_date").agg(
        F.max("reported").alias("reported"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.max("revised").alias("revised")).select(*DAY_TOTALS.fieldNames())


def county_board(days: DataFrame) -> DataFrame:
    """One row per county: its newest date and totals, its new cases since the date before, and how
    many of its dates a later copy revised."""
    newest = Window.partitionBy("fips").orderBy(F.desc("reported"), F.desc("file_date"))
    before = F.when(F.lead("reported").over(newest), F.lead("cases").over(newest))
    revised = F.count_if("revised").over(Window.partitionBy("fips"))
    return days.withColumns({"place": F.row_number().over(newest), "before": before, "revised_dates": revised}).filter(
        "place = 1 and reported").select("fips", F.col("file_date").alias("last_date"), "cases", "deaths",
                                         (F.col("cases") - F.col("before")).alias("new_cases"), "revised_dates")


def read_board(spark: SparkSession, target: str) -> DataFrame:
    """The board as of the last finished batch of the stream that keeps ``target``."""
    return county_board(read_table(spark, target, DAY_TOTALS))


def keep_county_totals(spark: SparkSession, stream: DataFrame, key_rules: DataFrame, target: str, checkpoint: str,
                       landing: str, available_now: bool = True):
    """Start keeping the totals of a streaming DataFrame of report lines at ``target``; returns the query."""
    landed = Landing(spark, landing)

    def update(lines: DataFrame, batch_id: int) -> None:
        dates = landed.add(lines, batch_id)
        if dates:
            replace_dates(spark, day_totals(landed.lines(dates), key_rules), target, dates)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
