"""Case rows rolled up to counties and metros, one row per area and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseatlas.operators.capacity import CAPACITY_COLUMNS
from caseatlas.rules import SERIES_CUTOVER
from caseatlas.operators.sizing import broadcast_if_small

AREA_DAILY_COLUMNS = (
    "area_kind", "geoid", "cbsa", "fips", "area_name", "area_type", "population", "file_date",
    "cases", "deaths", *CAPACITY_COLUMNS,
)


def unique_by(df: DataFrame, keys) -> DataFrame:
    """One row per key: a repeated key keeps its smallest row, so dimension rows
    listed twice are counted once and the choice does not depend on order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def splice_sources(daily_rows: DataFrame, series_rows: DataFrame,
                   cutover: str = SERIES_CUTOVER) -> DataFrame:
    """One county case series: series feed before ``cutover``, daily feed from it on.

    Only US rows of the daily feed are used; the series feed has no
    recoveries or active counts, so they are 0.  Every row is kept.
    """
    day = F.lit(cutover).cast("date")
    daily = daily_rows.filter((F.col("country") == "US") & (F.col("file_date") >= day)).select(
        "file_date", "fips", F.col("state").alias("state_name"), F.col("county").alias("county_name"),
        "cases", "deaths", "recovered", "active")
    series = series_rows.filter(F.col("file_date") < day).select(
        "file_date", "fips", "state_name", "county_name", "cases", "deaths",
        F.lit(0).cast("bigint").alias("recovered"), F.lit(0).cast("bigint").alias("active"))
    return daily.unionByName(series)


def cases_by_county_day(spliced: DataFrame) -> DataFrame:
    """Cases and deaths summed per (fips, file_date); partial sums run map-side,
    so a code shared by many reporting places does not overload one task."""
    return (spliced.filter(F.col("file_date").isNotNull() & F.col("fips").isNotNull())
            .groupBy("fips", "file_date")
            .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")))


def named_counties(census: DataFrame, states: DataFrame) -> DataFrame:
    """Census rows other than state totals whose state is in ``states``, with their display name."""
    census = unique_by(census.filter(F.col("county_num") != 0), ["fips"])
    states = unique_by(states, ["state_name"])
    return (census.join(broadcast_if_small(states), census["state"] == states["state_name"])
            .select("fips", F.concat_ws(", ", "county", "abbreviation").alias("area_name"),
                    F.col("pop_2018").alias("population")))


def county_daily(census: DataFrame, states: DataFrame, county_cases: DataFrame,
                 capacity: DataFrame) -> DataFrame:
    """Per county and date: cases, deaths, population and capacity.

    A county with no case rows gets one row with a NULL date.
    """
    rows = (named_counties(census, states).join(county_cases, "fips", "left")
            .join(capacity.select("fips", *CAPACITY_COLUMNS), "fips", "left"))
    return rows.select(
        F.lit("county").alias("area_kind"), F.col("fips").alias("geoid"),
        F.lit(0).alias("cbsa"), "fips", "area_name", F.lit("County").alias("area_type"),
        "population", "file_date", "cases", "deaths", *CAPACITY_COLUMNS)


def metro_daily(metros: DataFrame, members: DataFrame, county_cases: DataFrame,
                capacity: DataFrame) -> DataFrame:
    """Per metro and date: member counties' cases and deaths with metro population.

    Only members reporting that day contribute.  A metro with a member that
    never reports also gets one row with a NULL date; memberless metros are
    dropped.
    """
    bridge = members.select("cbsa", F.col("fips_stcou").alias("fips")).distinct()
    metros = unique_by(metros, ["cbsa"])
    daily = (bridge.join(county_cases, "fips")
             .groupBy("cbsa", "file_date")
             .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")))
    silent = (bridge.join(county_cases.select("fips").distinct(), "fips", "left_anti")
              .select("cbsa").distinct()
              .select("cbsa", F.lit(None).cast("date").alias("file_date"),
                      F.lit(None).cast("bigint").alias("cases"),
                      F.lit(None).cast("bigint").alias("deaths")))
    rows = (metros.join(daily.unionByName(silent), "cbsa")
            .join(capacity.select("cbsa", *CAPACITY_COLUMNS), "cbsa", "left"))
    return rows.select(
        F.lit("metro").alias("area_kind"), F.col("cbsa").cast("string").alias("geoid"),
        "cbsa", F.lit(None).cast("string").alias("fips"), F.col("msa_name").alias("area_name"),
        F.col("msa_type").alias("area_type"), F.col("pop_2018").alias("population"),
        "file_date", "cases", "deaths", *CAPACITY_COLUMNS)


def area_daily(metro_rows: DataFrame, county_rows: DataFrame) -> DataFrame:
    """Metro rows then county rows.  Counties in metros appear at both levels,
    so totals over this table double count."""
    return metro_rows.unionByName(county_rows)


def metro_drilldown(metros: DataFrame, members: DataFrame, spliced: DataFrame,
                    cbsa_codes=None) -> DataFrame:
    """Member counties of the chosen metros (all when ``cbsa_codes`` is None)
    with their case rows, newest first."""
    if cbsa_codes is not None:
        metros = metros.filter(F.col("cbsa").isin([int(c) for c in cbsa_codes]))
    chosen = metros.select("cbsa", "msa_name")
    # The member list is broadcast when within the row bound, so case rows of
    # a code shared by many places are never shuffled together.
    counties = broadcast_if_small(chosen.join(members.select("cbsa", "fips_stcou", "county_name"), "cbsa"))
    rows = counties.join(spliced.select(F.col("fips").alias("fips_stcou"), "file_date", "cases", "deaths"),
                         "fips_stcou")
    return (rows.select("cbsa", "msa_name", "fips_stcou", "county_name", "file_date", "cases", "deaths")
            .orderBy("cbsa", "fips_stcou", F.desc("file_date")))
