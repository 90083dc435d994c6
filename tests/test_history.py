"""What was known when, with file copies made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from caseatlas.operators import history
from caseatlas.operators.geography import cases_by_county_day
from caseatlas.plans.history import case_history_versions
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sources.daily_reports import daily_report_rows
from pyspark.sql import functions as F

LINES = "file_path string, fetched_at timestamp, line_no int, line string"
RULES = "rule string, state string, county string, fips string"
DAY = dt.date(2020, 4, 1)


def record(fips, cases, deaths="", country="US"):
    return f"{fips},A,Alpha,{country},2020-04-01 22:00:00,,,{cases},{deaths},0,0,x,,"


def copy(path, day, *records, header=REPORT_LAYOUTS[3]):
    return [(path, dt.datetime(2020, 5, day), n, text) for n, text in enumerate((header, *records), 1)]


def test_versions_of_a_county(spark):
    a, b = "x/04-01-2020.csv", "y/04-01-2020.csv"
    copies = [
        copy(a, 1, record("1001", 5, 1), record("01001", 2), record("01003", "", ""), record("01009", 1, 1, "XX"), record("", 9)),
        copy(b, 2, record("01001", 10)),
        copy(a, 3, record("01001", 7, 1), record("01003", 0)),      # the same numbers for 01001
        copy(a, 4, header="City,Count"),                            # unknown: the file holds nothing now
        copy(a, 5, record("01001", 7, 1)),
    ]
    lines = spark.createDataFrame([line for lines in copies for line in lines], LINES)
    found = history.county_versions(lines, spark.createDataFrame([], RULES), history.copy_spans(lines))
    at = lambda day: day and dt.datetime(2020, 5, day)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("01001", DAY, at(1), at(2), 7, 1), ("01001", DAY, at(2), at(4), 17, 1), ("01001", DAY, at(4), at(5), 10, None),
        ("01001", DAY, at(5), None, 17, 1),
        ("01003", DAY, at(1), at(3), None, None), ("01003", DAY, at(3), at(4), 0, None)], key=str)
    assert [tuple(r) for r in history.known_at(found, "2020-05-04 12:00:00").collect()] == [("01001", DAY, 10, None)]


def test_every_time_gives_the_load_of_its_copies(spark):
    rng = random.Random(2)
    lines = []
    for day in range(1, 9):
        for path in rng.sample(["x/04-01-2020.csv", "y/04-01-2020.csv", "x/04-02-2020.csv"], 2):
            header = "City,Count" if rng.random() < 0.2 else REPORT_LAYOUTS[3]
            lines += copy(path, day, *(record(f"0100{rng.randint(1, 3)}", rng.choice(["", 1, 2]), rng.choice(["", 0])) for _ in range(3)), header=header)
    lines, rules = spark.createDataFrame(lines, LINES), spark.createDataFrame([], RULES)
    versions = history.county_versions(lines, rules, history.copy_spans(lines)).cache()
    for day in range(1, 9):
        time = dt.datetime(2020, 5, day, 12)
        loaded = cases_by_county_day(daily_report_rows(lines.filter(F.col("fetched_at") <= F.lit(time)), rules))
        assert sorted(map(str, history.known_at(versions, F.lit(time)).collect())) == sorted(map(str, loaded.collect())), day


def test_spans_do_not_overlap_over_the_tables(spark, small_folder):
    versions = case_history_versions(spark, small_folder).cache()
    pairs = versions.alias("a").join(versions.alias("b"), ["fips", "file_date"]).filter("a.known_from < b.known_from")
    assert versions.count() > 0 and pairs.filter("a.known_until is null or a.known_until > b.known_from").count() == 0
