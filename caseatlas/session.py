"""Session construction and shared storage locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "caseatlas",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps in the daily files carry no zone, so the session zone is UTC
    and wall-clock values pass through parsing unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    A session on one machine may name none; its table warehouse is used then.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/caseatlas-work"
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short ``text`` as the single file ``path``, replacing an earlier one."""
    fs, hadoop_path = _located(spark, path)
    out = fs.create(hadoop_path, True)
    out.write(bytearray(text.encode()))
    out.close()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have ``path``, a folder that this session has made, removed when the application ends."""
    fs, hadoop_path = _located(spark, path)
    fs.deleteOnExit(hadoop_path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor recomputes nothing above them.
    The folder is new and is removed when the application ends.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
