"""Case totals of states, census divisions and regions, and the nation, from one pass over the cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseatlas.functions.numeric import per_10k
from caseatlas.operators.series import with_increases
from caseatlas.operators.sizing import broadcast_if_small

NATION = "US"


def level_totals(spliced: DataFrame, census: DataFrame) -> DataFrame:
    """Per level, name and date: cases, deaths, their changes and rates per 10,000 people.

    Every case row counts once at each level, under its state's name as given; a name the census
    lacks belongs to the nation and to a region and division without a code.  Cases are summed
    per state and date before the levels are formed, so the levels multiply few rows.  The
    population is that of all the group's states.
    """
    place = F.struct("state_num", "region", "division", F.col("pop_2018").alias("population"))
    states = census.filter(F.col("county_num") == 0).groupBy(F.col("state").alias("state_name")).agg(
        F.min(place).alias("s")).select("state_name", "s.region", "s.division", "s.population")
    level = lambda level, name: F.struct(F.lit(level).alias("level"), name.cast("string").alias("name"))
    levels = F.inline(F.array(level("nation", F.lit(NATION)), level("region", F.col("region")),
                              level("division", F.col("division")), level("state", F.col("state_name"))))
    people = states.select("population", levels).groupBy("level", "name").agg(F.sum("population").alias("population"))
    by_state = spliced.filter(F.col("file_date").isNotNull()).groupBy("state_name", "file_date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    grouped = by_state.join(broadcast_if_small(states), "state_name", "left").select("file_date", "cases", "deaths", levels).groupBy(
        "level", "name", "file_date").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    # The series rules know a group by its kind and code.
    series = with_increases(grouped.select(F.col("level").alias("area_kind"), F.col("name").alias("geoid"), "file_date", "cases", "deaths"))
    rows = series.select(F.col("area_kind").alias("level"), F.col("geoid").alias("name"), "file_date", "cases", "deaths",
                         F.col("signed_increase").alias("increase"), F.col("signed_deaths_increase").alias("deaths_increase"))
    return rows.join(broadcast_if_small(people), ["level", "name"], "left").select(
        "level", "name", "file_date", "population", "cases", "deaths", "increase", "deaths_increase",
        per_10k("cases", "population").alias("cases_per_10k_people"), per_10k("deaths", "population").alias("deaths_per_10k_people"),
        per_10k("increase", "population").alias("increase_per_10k_people"))
