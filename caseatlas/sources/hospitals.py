"""Hospital capacity list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TEXT_COLUMNS = (
    "x", "y", "hospital_name", "hospital_type", "hq_address", "hq_address1", "hq_city",
    "hq_state", "hq_zip_code", "county_name", "state_name", "state_fips", "cnty_fips", "fips",
)
BED_COLUMNS = ("num_licensed_beds", "num_staffed_beds", "num_icu_beds")


def _integer(c: str):
    text = F.trim(F.col(c))
    return F.when(text != "", F.coalesce(text.try_cast("bigint"),
                                         text.try_cast("decimal(38,10)").try_cast("bigint")))


def hospital_rows(hospitals: DataFrame) -> DataFrame:
    """Typed hospitals: blank measures become NULL, bed counts integers."""
    return hospitals.select(
        F.col("objectid").cast("bigint").alias("objectid"),
        *[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS],
        *[_integer(c).alias(c) for c in BED_COLUMNS],
        F.when(F.trim(F.col("bed_utilization")) != "",
               F.trim(F.col("bed_utilization")).try_cast("double")).alias("bed_utilization"),
        _integer("potential_increase_in_bed_capac").alias("potential_increase_in_bed_capac"),
    ).select("objectid", "x", "y", "hospital_name", "hospital_type", "hq_address", "hq_address1",
             "hq_city", "hq_state", "hq_zip_code", "county_name", "state_name", "state_fips",
             "cnty_fips", "fips", *BED_COLUMNS, "bed_utilization", "potential_increase_in_bed_capac")
