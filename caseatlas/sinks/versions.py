"""Stored tables that change group by group, without rewriting what stays as it is.

A table lies in one folder per version.  A version holds the rows of just the groups it
replaced, and an index that says, for every group there is, which version has its rows.  The
file ``current_version`` names the one that counts; it is written last, so a run that stops
half way leaves the table as it was, and several tables in one folder change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.session import path_exists, write_file


class VersionedTables:
    """Tables under ``folder``, each with the columns that name its groups.

    ``groups`` maps a table's name to those columns, e.g. ``{"series": ("area_kind", "geoid")}``.
    """

    def __init__(self, spark: SparkSession, folder: str, groups: dict[str, tuple[str, ...]]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.groups = groups

    def version(self) -> int:
        """The version that counts, or 0 before the first one."""
        path = f"{self.folder}/current_version"
        return int(self.spark.read.text(path).first()[0]) if path_exists(self.spark, path) else 0

    def _path(self, name: str, part: str, version: int) -> str:
        return f"{self.folder}/{name}/{part}/version={version}"

    def _index(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name, "index", self.version()))

    def read(self, name: str) -> DataFrame:
        """The rows of a table as of the version that counts."""
        index = self._index(name)
        rows = self.spark.read.option("basePath", f"{self.folder}/{name}/rows").parquet(f"{self.folder}/{name}/rows")
        keys = [F.col(f"r.{c}").eqNullSafe(F.col(f"i.{c}")) for c in self.groups[name]]
        return rows.alias("r").join(broadcast_if_small(index).alias("i"), [*keys, F.col("r.version") == F.col("i._version")],
                                    "left_semi").drop("version")

    def replace(self, changes: dict[str, tuple[DataFrame, DataFrame | None]]) -> None:
        """Store a new version in which, per table, (rows, groups) holds: all groups in ``groups`` have
        just the given rows, or none, and all others stay.  With ``None`` for groups, the rows
        are the whole table."""
        version = self.version() + 1
        for name, columns in self.groups.items():
            if name not in changes:
                self._index(name).write.mode("overwrite").parquet(self._path(name, "index", version))
                continue
            rows, groups = changes[name]
            rows.write.mode("overwrite").parquet(self._path(name, "rows", version))
            index = rows.select(*columns).distinct().withColumn("_version", F.lit(version))
            if groups is not None:
                index = self._index(name).join(groups.select(*columns), list(columns), "left_anti").unionByName(index)
            index.write.mode("overwrite").parquet(self._path(name, "index", version))
        write_file(self.spark, f"{self.folder}/current_version", str(version))
