"""Folder reader, map export and area reports, with rows worked out by hand.

All places, codes and counts below are made up for the tests.
"""

import datetime as dt
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from caseatlas.operators import geography
from caseatlas.operators.ratios import with_metrics
from caseatlas.plans import queries
from caseatlas.plans.loads import DAILY_SCHEMA, load_daily_reports, load_report_folder, read_stored
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sources.daily_reports import read_report_folder
from tests.helpers import area_rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_folder_of_daily_files(spark, scratch):
    folder = pathlib.Path(scratch, "reports", "north")
    folder.mkdir(parents=True)
    record = "01001,Place,Alabama,US,2020-04-01 22:00:00,,,5,1,0,0,x,,"
    (folder / "04-01-2020.csv").write_bytes(f"﻿{REPORT_LAYOUTS[3]}\r\n{record}\r\n\r\n{record}".encode())
    (folder / "notes.txt").write_text("not a report\n")
    lines = read_report_folder(spark, f"{scratch}/reports")
    assert rows_of(lines.select("line_no", "line")) == [(1, "﻿" + REPORT_LAYOUTS[3]), (2, record), (4, record)]
    rules = spark.createDataFrame([], "rule string, state string, county string, fips string")
    load_daily_reports(spark, lines, rules, f"{scratch}/t")
    loaded = lambda: rows_of(read_stored(spark, f"{scratch}/t", DAILY_SCHEMA).select("file_date", "fips", "cases", "deaths"))
    assert loaded() == [(dt.date(2020, 4, 1), "01001", 5, 1)] * 2

    # A second folder adds to the date, an unknown header is reported, and one file may be loaded alone.
    other = pathlib.Path(scratch, "reports", "south")
    other.mkdir()
    (other / "04-01-2020.csv").write_text(f"{REPORT_LAYOUTS[3]}\n{record}\n")
    (other / "04-02-2020.csv").write_text("City,Count\nA,1\n")
    rejected = load_report_folder(spark, f"{scratch}/reports", rules, f"{scratch}/t")
    assert [(r["file_path"][-14:], r["header"], r["records"]) for r in rejected.collect()] == [("04-02-2020.csv", "City,Count", 1)]
    assert loaded() == [(dt.date(2020, 4, 1), "01001", 5, 1)] * 3
    load_report_folder(spark, f"{other}/04-01-2020.csv", rules, f"{scratch}/t")
    assert loaded() == [(dt.date(2020, 4, 1), "01001", 5, 1)]


def test_metro_drilldown_lists_members_newest_first(spark):
    metros = spark.createDataFrame([(100, "M"), (200, "N")], "cbsa int, msa_name string")
    members = spark.createDataFrame([(100, "01001", "A"), (200, "01003", "B")], "cbsa int, fips_stcou string, county_name string")
    cases = spark.createDataFrame([("01001", 1, 5, 0), ("01001", 2, 6, 1), ("01003", 1, 9, 0), ("01005", 1, 7, 0)],
                                  "fips string, file_date int, cases long, deaths long")
    got = [tuple(r) for r in geography.metro_drilldown(metros, members, cases).collect()]
    assert got == [(100, "M", "01001", "A", 2, 6, 1), (100, "M", "01001", "A", 1, 5, 0), (200, "N", "01003", "B", 1, 9, 0)]
    assert geography.metro_drilldown(metros, members, cases, ["200"]).count() == 1


def test_default_metrics(spark):
    rows = with_metrics(area_rows(spark, {"01001": {1: (20, 2), 2: (50, 5)}}, population=20000, staffed=10))
    newest = rows.orderBy(F.desc("file_date")).first()
    assert (newest["cases_per_bed"], newest["cases_per_icu_bed"], newest["deaths_increase"]) == (5.0, None, 3)
    assert (newest["deaths_per_10k_people"], newest["deaths_per_case"]) == (2.5, 0.1)


def test_reports_rank_from_the_top(spark, small_folder):
    trend = queries.weekly_trend_ranking(spark, small_folder, n=5).collect()
    report = queries.comparison_report(spark, small_folder, n=5).collect()
    assert [r["rank"] for r in trend] == [r["rank"] for r in report] == list(range(1, len(report) + 1))
    changes = [r["new_rate_change"] for r in trend]
    known = [x for x in changes if x is not None]
    assert changes == sorted(known, reverse=True) + [None] * (len(changes) - len(known))
