"""Jobs that check where things are: hospitals against county shapes, names against county codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.operators import location, matching
from caseatlas.plans.chain import CaseChain
from caseatlas.plans.queries import unresolved_keys


def hospital_location_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals with the counties they lie in, to find those recorded in another county."""
    chain = CaseChain(spark, folder)
    return location.hospital_locations(chain.hospitals, chain.shapes)


def place_code_suggestions(spark: SparkSession, folder: str, min_score: float = matching.MIN_SCORE) -> DataFrame:
    """Census counties for the places of both case feeds and the hospital list that arrive without a code."""
    chain = CaseChain(spark, folder)
    blank = F.trim(F.coalesce("fips", F.lit(""))) == ""

    def places(source: str, rows: DataFrame, state: str, county: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(state).alias("state"), F.col(county).alias("county"))

    daily = places("daily", unresolved_keys(spark, folder), "state", "county")
    series = places("series", chain.series_rows.filter(blank), "state_name", "county_name")
    hospitals = places("hospitals", chain.hospitals.filter(blank), "state_name", "county_name")
    return matching.code_suggestions(daily.unionByName(series).unionByName(hospitals), chain.census, min_score)
