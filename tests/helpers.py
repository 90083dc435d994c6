"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseatlas.operators.geography import AREA_DAILY_COLUMNS

AREA_SCHEMA = ("area_kind string, geoid string, cbsa int, fips string, area_name string, area_type string, "
               "population bigint, file_date date, cases bigint, deaths bigint, num_hospitals bigint, "
               "licensed_beds bigint, staffed_beds bigint, icu_beds bigint, combined_bed_utilization double")

DAY0 = dt.date(2020, 6, 1)


def day(n: int) -> dt.date:
    """Calendar day ``n`` (1-based) of the test month."""
    return DAY0 + dt.timedelta(days=n - 1)


def area_rows(spark: SparkSession, series: dict, population: int = 50000, staffed=20, icu=0) -> DataFrame:
    """Area-by-day rows from ``{geoid: {day: (cases, deaths)}}``."""
    rows = []
    for geoid, days in series.items():
        for d, value in days.items():
            cases, deaths = value if isinstance(value, tuple) else (value, 0)
            rows.append(("county", geoid, 0, geoid, f"Area {geoid}", "County", population, day(d), cases, deaths,
                         1, staffed, staffed, icu, None))
    return spark.createDataFrame(rows, AREA_SCHEMA).select(*AREA_DAILY_COLUMNS)
