"""Stored tables: full refresh, append and replacement of whole dates.

Daily tables are partitioned by ``file_date`` so that a reload touches only
the dates it loads (dynamic partition overwrite), and readers prune to the
dates they ask for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.session import path_exists


# Rows of one date that a single task writes.
ROWS_PER_TASK = 2_000_000


def write_parallelism(spark: SparkSession) -> int:
    """Tasks for a date-partitioned write: enough that dates spread over every core.

    An explicit count keeps adaptive execution from folding the write into a
    single task that would create every date folder alone.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism) * 4


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by=None) -> None:
    """Full refresh (``overwrite``) or ``append`` of a Parquet table."""
    # Whatever the session's default, a full refresh leaves no old partition behind.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_by_date(df: DataFrame, target: str) -> None:
    """Full refresh of a table clustered by ``file_date``.

    Rows are range-partitioned and sorted by date, so each file covers a
    date range and Parquet min/max statistics let readers skip files when
    they filter on a date, without one folder per date.
    """
    (df.repartitionByRange("file_date").sortWithinPartitions("file_date")
     .write.mode("overwrite").parquet(target))


def read_table(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """A stored table, or an empty one of ``schema`` when it does not exist yet."""
    if path_exists(spark, target):
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(target)
    if schema is None:
        raise FileNotFoundError(target)
    return spark.createDataFrame([], schema)


def replace_whole(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` by ``df`` and return what is stored."""
    write_table(df, target)
    return read_table(df.sparkSession, target, df.schema)


def replace_stacked(rows: DataFrame, folder: str, names: tuple[str, ...]) -> DataFrame:
    """Replace one table per name of the column ``target`` under ``folder``; return them stacked.

    ``rows`` should be stored already, so that a fault in it stops the job
    before any old table is touched.
    """
    out = None
    for name in names:
        part = replace_whole(rows.filter(F.col("target") == name), f"{folder.rstrip('/')}/{name}")
        out = part if out is None else out.unionByName(part)
    return out


def gathered_by_date(rows: DataFrame, largest_date: int = 0) -> DataFrame:
    """``rows`` with each date in one task, or in several if ``largest_date``, the most rows a
    date has, is too large for one."""
    split = F.pmod(F.xxhash64(*rows.columns), F.lit(largest_date // ROWS_PER_TASK + 1))
    return rows.repartition(write_parallelism(rows.sparkSession), F.col("file_date"), split)


def replace_dates(spark: SparkSession, rows: DataFrame, target: str, dates=None,
                  dates_with_rows=None, largest_date: int = 0) -> None:
    """Replace the stored rows of every date in ``rows``, and empty ``dates`` that have none.

    ``dates`` lists every date being reloaded (a date whose files hold no
    records must end empty); dates not listed and absent from ``rows`` keep
    their rows.  ``dates_with_rows``, when the caller knows it from file
    metadata, lists the dates of ``dates`` that do have rows, so ``rows`` is
    computed once, by the write.  Without it ``rows`` is persisted for the
    write and the date check; pass it for large inputs.  Rows that the caller
    has persisted stay so.  Rows are gathered
    by date before writing; ``largest_date``, the most rows a date has, lets
    dates that are too large for one task go to several.  Rerunning with the
    same input leaves the same table.
    """
    level = rows.storageLevel
    cached = dates is not None and dates_with_rows is None and not (level.useMemory or level.useDisk)
    if cached:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    (gathered_by_date(rows, largest_date).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(target))
    if dates is None:
        return
    if dates_with_rows is None:
        present = {r["file_date"] for r in rows.select("file_date").distinct().collect()}
    else:
        present = set(dates_with_rows)
    if cached:
        rows.unpersist()
    data_schema = rows.drop("file_date").schema
    for day in sorted(set(dates) - present):
        if path_exists(spark, f"{target}/file_date={day.isoformat()}"):
            (spark.createDataFrame([], data_schema).write.mode("overwrite")
             .parquet(f"{target}/file_date={day.isoformat()}"))
