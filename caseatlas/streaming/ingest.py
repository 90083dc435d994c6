"""Continuous ingest of daily case files.

Report lines arrive as a stream of file copies.  Each micro-batch lands its
lines (idempotently, by batch id), recomputes the review of the dates it
touched from every copy landed so far, stores those findings by date, and
loads the dates the gate approves.  There is no watermark: an old date that
arrives late is audited and loaded like any other, and a later copy of a
file replaces its date.  Restarting from the checkpoint replays at most
the unfinished batch, whose writes replace rather than add, so no copy is
loaded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseatlas.plans.loads import DAILY_SCHEMA, read_stored
from caseatlas.sinks.tables import replace_dates
from caseatlas.sources import daily_reports
from caseatlas.streaming.landing import Landing


def accept_all() -> Column:
    return F.lit(True)


class ReportIngest:
    """The per-batch work of the stream; usable on its own for a static batch."""

    def __init__(self, spark: SparkSession, key_rules: DataFrame, census_rows: DataFrame,
                 target: str, landing: str, findings: str, gate: Column | None = None):
        self.spark = spark
        self.key_rules = key_rules
        self.census = census_rows
        self.target = target
        self.landing = Landing(spark, landing)
        self.findings = findings.rstrip("/")
        self.gate = gate if gate is not None else accept_all()

    def process(self, lines: DataFrame, batch_id: int) -> None:
        from caseatlas.plans.queries import ReviewInputs, review_table
        dates = self.landing.add(lines, batch_id)
        if not dates:
            return
        current = self.landing.lines(dates)
        accepted = daily_reports.accepted_files(current).persist()
        records = daily_reports.with_key_resolution(
            daily_reports.parse_records(current, accepted), self.key_rules).persist()
        # Dates that arrive together see each other's rows, not what the target held of them.
        history = read_stored(self.spark, self.target, DAILY_SCHEMA).filter(
            ~F.col("file_date").isin(dates)).unionByName(daily_reports.typed_rows(records))
        review = ReviewInputs(current, self.key_rules, self.census, history, accepted, records).persist()
        tables = {name: df.persist() for name, df in review.findings().items()}
        for name, df in tables.items():
            replace_dates(self.spark, df, f"{self.findings}/{name}", dates)
        # The batch's own tables, still persisted, are what was just stored for its dates,
        # so the gate reads them instead of listing every stored date again.
        summary = review_table(tables)
        files = review.files
        reviewed = summary.select("file_date").distinct()
        approved = summary.filter(self.gate).select("file_date")
        # Dates without a review row (old layouts only) are approved by default.
        unreviewed = files.select("file_date").distinct().join(reviewed, "file_date", "left_anti")
        approved = approved.unionByName(unreviewed).distinct()
        load_files = files.join(approved, "file_date", "left_semi")
        per_date = (load_files.groupBy("file_date").agg(F.sum("records").alias("records"))
                    .collect())
        chosen = sorted(r["file_date"] for r in per_date)
        # A date whose latest copies all have unknown headers has no rows any more.
        rejected = sorted(set(dates) - {r["file_date"] for r in files.select("file_date").distinct().collect()})
        # Released before the target changes, since Spark plans whatever it keeps from a path anew when that path is written.
        for df in tables.values():
            df.unpersist()
        review.release()
        if chosen:
            rows = daily_reports.typed_rows(records.filter(F.col("file_date").isin(chosen)))
            replace_dates(self.spark, rows, self.target, chosen,
                          dates_with_rows=[r["file_date"] for r in per_date if r["records"] > 0],
                          largest_date=max(r["records"] for r in per_date))
        if rejected:
            replace_dates(self.spark, self.spark.createDataFrame([], DAILY_SCHEMA), self.target, rejected, dates_with_rows=[])
        records.unpersist()


def ingest_new_reports(spark: SparkSession, stream: DataFrame, key_rules: DataFrame, census_rows: DataFrame,
                       target: str, checkpoint: str, landing: str, findings: str,
                       gate: Column | None = None, available_now: bool = True):
    """Start the ingest over a streaming DataFrame of report lines; returns the query."""
    ingest = ReportIngest(spark, key_rules, census_rows, target, landing, findings, gate)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: ingest.process(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
