"""Hospital capacity rolled up to counties and metros."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CAPACITY_COLUMNS = ("num_hospitals", "licensed_beds", "staffed_beds", "icu_beds",
                    "combined_bed_utilization")


def _partial_sums(hospitals: DataFrame, keys: list[str], extra=()) -> DataFrame:
    both = F.col("bed_utilization").isNotNull() & F.col("num_licensed_beds").isNotNull()
    return hospitals.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("num_hospitals"),
        F.sum("num_licensed_beds").alias("licensed_beds"),
        F.sum("num_staffed_beds").alias("staffed_beds"),
        F.sum("num_icu_beds").alias("icu_beds"),
        F.sum(F.when(both, F.col("bed_utilization") * F.col("num_licensed_beds"))).alias("_used"),
        F.sum(F.when(both, F.col("num_licensed_beds"))).alias("_beds"),
    )


def _utilization() -> F.Column:
    return F.when(F.col("_beds") != 0, F.try_divide(F.col("_used"), F.col("_beds").cast("double")))


def county_capacity(hospitals: DataFrame) -> DataFrame:
    """Per county code: hospital count, bed sums and licensed-bed-weighted utilization.

    Utilization averages over hospitals reporting both utilization and
    licensed beds; it is NULL when none do or their beds sum to 0.  The
    county and state names both come from one hospital: the lowest
    ``objectid`` among those naming both, else the lowest overall.
    """
    incomplete = F.col("county_name").isNull() | F.col("state_name").isNull()
    names = F.min_by(F.struct("county_name", "state_name"),
                     F.struct(incomplete, F.col("objectid"))).alias("_names")
    sums = _partial_sums(hospitals, ["fips"], extra=[names])
    return sums.select(
        "fips", F.col("_names.county_name").alias("county_name"),
        F.col("_names.state_name").alias("state_name"),
        F.col("num_hospitals").cast("bigint").alias("num_hospitals"),
        "licensed_beds", "staffed_beds", "icu_beds",
        _utilization().alias("combined_bed_utilization"))


def metro_capacity(metros: DataFrame, members: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per metro: the same measures over hospitals in its member counties.

    Hospitals are summed per county first, so the join to the membership
    bridge carries one row per county instead of one per hospital.
    """
    per_county = _partial_sums(hospitals, ["fips"])
    metros = metros.select("cbsa", "msa_name").groupBy("cbsa").agg(F.min("msa_name").alias("msa_name"))
    joined = (metros
              .join(members.select("cbsa", F.col("fips_stcou").alias("fips")).distinct(), "cbsa", "left")
              .join(per_county, "fips", "left"))
    sums = joined.groupBy("cbsa", "msa_name").agg(
        F.coalesce(F.sum("num_hospitals"), F.lit(0)).cast("bigint").alias("num_hospitals"),
        F.sum("licensed_beds").alias("licensed_beds"),
        F.sum("staffed_beds").alias("staffed_beds"),
        F.sum("icu_beds").alias("icu_beds"),
        F.sum("_used").alias("_used"), F.sum("_beds").alias("_beds"))
    return sums.select("cbsa", "msa_name", "num_hospitals", "licensed_beds", "staffed_beds",
                       "icu_beds", _utilization().alias("combined_bed_utilization"))
