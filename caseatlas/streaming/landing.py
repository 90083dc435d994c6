"""Arrived report lines, stored by file date so that later batches find a date's other copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.functions.parsing import file_date_of_path
from caseatlas.sinks.tables import gathered_by_date

LINE_COLUMNS = ("file_path", "fetched_at", "line_no", "line")


class Landing:
    """Report lines under ``folder``, as ``file_date=<d>/batch=<id>``.

    A replayed batch replaces only its own folders, and a date's copies from every batch
    sit under one folder, so reads list only the dates they need.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def add(self, lines: DataFrame, batch_id: int) -> list:
        """Store a batch's lines; return the file dates it touches."""
        staged = (lines.select(*LINE_COLUMNS)
                  .withColumn("file_date", file_date_of_path("file_path"))
                  .withColumn("batch", F.lit(batch_id).cast("bigint")))
        (gathered_by_date(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_date", "batch").parquet(self.folder))
        paths = lines.select("file_path").distinct()
        return [r["file_date"] for r in paths.select(file_date_of_path("file_path").alias("file_date")).distinct().collect()
                if r["file_date"] is not None]

    def lines(self, dates) -> DataFrame:
        """Every landed copy of the given dates' files, from every batch so far."""
        paths = [f"{self.folder}/file_date={d.isoformat()}" for d in dates]
        landed = self.spark.read.option("basePath", self.folder).parquet(*paths)
        return landed.select(*LINE_COLUMNS)
