"""Labor-area definitions, town population shares and employment sheets.

The sheets arrive as DataFrames of worksheet rows, one column per sheet
column; decoding the spreadsheet files themselves is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from caseatlas.operators.sizing import broadcast_if_small

SUPPRESSED = "**"


def labor_areas(sheet: DataFrame) -> DataFrame:
    """One row per labor area: ``area_id, area_type, msa_name``.

    The code is trimmed; a 5-character code is a metro area (type ``4``),
    anything else a non-metro area (``6``).  The name of the area's first
    sheet row wins when later rows spell it differently.
    """
    return (sheet.withColumn("area_id", F.trim(F.col("area_code")))
            .groupBy("area_id")
            .agg(F.min_by("area_name", "row_no").alias("msa_name"))
            .select("area_id",
                    F.when(F.length("area_id") == 5, F.lit("4")).otherwise(F.lit("6")).alias("area_type"),
                    "msa_name"))


def labor_area_counties(sheet: DataFrame) -> DataFrame:
    """One row per sheet row linking an area to a county or town."""
    return sheet.select(
        F.trim(F.col("area_code")).alias("area_id"),
        "state_code", "state_name", "state_abbr", "county_code", "township_code",
        F.col("county_name").alias("county_or_township_name"),
        F.concat(F.col("state_code"), F.col("county_code")).alias("fips_stcou"),
    )


def labor_area_tables(sheet: DataFrame) -> DataFrame:
    """Both labor-area tables stacked and named in ``target``."""
    s = F.lit(None).cast("string")
    areas = labor_areas(sheet).select(
        F.lit("bls_areas").alias("target"), "area_id", "area_type", "msa_name",
        s.alias("state_code"), s.alias("state_name"), s.alias("state_abbr"), s.alias("county_code"),
        s.alias("township_code"), s.alias("county_or_township_name"), s.alias("fips_stcou"))
    counties = labor_area_counties(sheet).select(
        F.lit("bls_area_counties").alias("target"), "area_id", s.alias("area_type"), s.alias("msa_name"),
        "state_code", "state_name", "state_abbr", "county_code", "township_code",
        "county_or_township_name", "fips_stcou")
    return areas.unionByName(counties)


def check_town_states(towns: DataFrame, codes: DataFrame) -> None:
    """Fail when a town's state name has no census state code."""
    missing = (towns.select("state_name").distinct()
               .join(codes, "state_name", "left_anti").limit(5).collect())
    if missing:
        raise ValueError(f"unknown state names: {sorted(str(r['state_name']) for r in missing)}")


def town_share_rows(towns: DataFrame, codes: DataFrame, check: bool = True) -> DataFrame:
    """Town shares with the state code resolved by exact state name.

    ``codes`` is the (state_code, state_name) list of the census; it has one
    row per state, so it is broadcast after a size check.
    """
    if check:
        check_town_states(towns, codes)
    resolved = towns.join(broadcast_if_small(codes), "state_name", "left")
    return resolved.select(
        "area_id", "state_code", "county_code", "township_code",
        F.col("town_name").alias("town_or_county_name"),
        F.col("share").cast("double").alias("pct_of_msa_by_population"),
        F.concat(F.col("state_code"), F.col("county_code")).alias("fips_stcou"),
    )


def employment_rows(oes: DataFrame) -> DataFrame:
    """Employment by area and occupation; the suppression mark becomes NULL."""
    text = F.trim(F.col("tot_emp"))
    return oes.select(
        "area", "area_title", "area_type", "occ_code", "occ_title", "o_group",
        F.when(text != SUPPRESSED, F.coalesce(text.try_cast("bigint"),
                                              text.try_cast("decimal(38,10)").try_cast("bigint")))
        .alias("tot_emp"),
    )
