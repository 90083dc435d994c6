"""Second case feed: one text row per county and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseatlas.functions.parsing import strict_count
from caseatlas.rules import series_overrides
from caseatlas.operators.sizing import broadcast_if_small

SERIES_COLUMNS = ("file_date", "county_name", "state_name", "fips", "cases", "deaths")


def county_series_rows(series: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Typed series rows with name-based code overrides and strict counts.

    A (state, county) pair listed as an override always takes its code,
    with case and spaces significant; other rows keep their code, an empty
    one staying empty.  Repeated rows are kept.
    """
    overrides = broadcast_if_small(series_overrides(key_rules).select(
        F.col("state").alias("o_state"), F.col("county").alias("o_county"),
        F.col("fips").alias("o_fips")))
    joined = series.join(
        overrides,
        (series["state"] == overrides["o_state"]) & (series["county"] == overrides["o_county"]),
        "left")
    return joined.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("file_date"),
        F.col("county").alias("county_name"),
        F.col("state").alias("state_name"),
        F.coalesce(F.col("o_fips"), F.col("fips")).alias("fips"),
        strict_count("cases").alias("cases"),
        strict_count("deaths").alias("deaths"),
    )
