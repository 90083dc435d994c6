"""Access to the raw feed tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "report_lines", "county_series", "census_counties", "metro_delineation", "hospitals",
    "labor_area_sheet", "town_shares", "oes_employment", "area_shapes",
    "published_features", "key_rules", "state_names",
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
