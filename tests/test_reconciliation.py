"""Comparisons between case sources and jobs over the whole stored database, with rows worked out by hand.

All places, codes and counts below are made up for the tests.
"""

import datetime as dt
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from caseatlas.operators import reconciliation
from caseatlas.plans.chain import CaseChain
from caseatlas.plans.database import database_build, update_daily
from caseatlas.plans.loads import DAILY_SCHEMA, load_daily_reports, read_stored
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sources.daily_reports import republished_copies

D1, D2, D3 = (dt.date(2020, 4, n) for n in (1, 2, 3))
CASES = "fips string, file_date date, cases long, deaths long"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_feeds_side_by_side(spark):
    daily = spark.createDataFrame([("US", "01001", D1, 5, None), ("US", "01001", D1, 7, None), ("US", "", D1, 9, 9), ("US", None, D1, 9, 9),
                                   ("XX", "01001", D1, 9, 9)], "country string, " + CASES)
    series = spark.createDataFrame([("01001", D1, 10, 1), ("01003", D1, 4, 0), ("XXXXX", D1, 9, 9)], CASES)
    assert rows_of(reconciliation.feed_comparison(daily, series)) == [
        ("01001", D1, 12, 10, 2, None, 1, None), ("01003", D1, None, 4, None, None, 0, None)]


def test_cases_by_where_they_arrive(spark):
    frame = spark.createDataFrame
    census = frame([("01001", 1, "Alpha", "A", 10), ("01003", 3, "Alpha", "B", 10), ("01000", 0, "Alpha", "Alpha", 20), ("09001", 1, "Beta", "C", 10)],
                   "fips string, county_num int, state string, county string, pop_2018 long")
    states = frame([("Alpha", "AL")], "state_name string, abbreviation string")
    metros = frame([(100,), (200,)], "cbsa int")
    # Two metros list the same county, and one metro is unknown.
    members = frame([(100, "01001"), (200, "01001"), (100, "90044"), (300, "01003")], "cbsa int, fips_stcou string")
    cases = frame([(D1, "Alpha", "01001", 1), (D1, "Alpha", "01001", 1), (D1, "Alpha", "01003", 10), (D1, "Alpha", "90044", 100),
                   (D1, "Alpha", None, 1000), (D1, "Alpha", "09001", 10000), (D1, None, "01001", None)],
                  "file_date date, state_name string, fips string, cases long")
    got = reconciliation.state_case_attribution(cases, census, states, metros, members)
    assert rows_of(got) == [(D1, "Alpha", 11112, 12, 102, 11000), (D1, None, 0, 0, 0, 0)]


def test_revisions_of_a_file(spark):
    record = lambda fips, county, cases, deaths="": f"{fips},{county},Alpha,US,2020-04-01 22:00:00,,,{cases},{deaths},0,0,x,,"
    copies = {
        1: [REPORT_LAYOUTS[3], record("1001", "A", 5, 1), record("01003", "B", 2), record("01005", "C", 3)],
        2: ["City,Count", "A,1"],
        3: [REPORT_LAYOUTS[3], record("01001", "A", 2, 1), record("01001", "A", 3), record("01003", "B", 2, 0), record("01007", "D", 1)],
        4: [REPORT_LAYOUTS[3]],
    }
    lines = [("x/04-01-2020.csv", dt.datetime(2020, 5, copy), n, text) for copy, texts in copies.items() for n, text in enumerate(texts, 1)]
    lines.append(("y/04-01-2020.csv", dt.datetime(2020, 5, 1), 1, REPORT_LAYOUTS[3]))
    lines = spark.createDataFrame(lines, "file_path string, fetched_at timestamp, line_no int, line string")
    rules = spark.createDataFrame([], "rule string, state string, county string, fips string")
    got = reconciliation.report_revisions(lines, rules, republished_copies(lines))
    found = {(r["fetched_at"].day, r["fips"]): (r["change"], r["old_cases"], r["new_cases"], r["old_deaths"], r["new_deaths"]) for r in got.collect()}
    assert found == {
        (3, "01003"): ("changed", 2, 2, None, 0), (3, "01005"): ("removed", 3, None, None, None), (3, "01007"): ("added", None, 1, None, None),
        (4, "01001"): ("removed", 5, None, 1, None), (4, "01003"): ("removed", 2, None, 0, None), (4, "01007"): ("removed", 1, None, None, None)}


def test_restated_numbers(spark):
    feature = lambda **p: json.dumps({"type": "Feature", "properties": p})
    published = spark.createDataFrame([
        ("2020-04-03-x", 1, feature(id="01001", area_type="County", cases=99)),
        ("2020-04-03-x", 2, feature(id="01001", area_type="County", cases=30.0, deaths=3, cases_history=[21, 10, 5], deaths_history=[2])),
        ("2020-04-03-x", 3, feature(GEOID="100", cases=7)),
        ("2020-04-03-x", 4, feature(cases=7)),
    ], "export_name string, line_no long, feature string")
    # No report came on the second of the month.
    calendar = spark.createDataFrame([(D3, 0), (D1, 1)], "file_date date, position int")
    series = spark.createDataFrame([("county", "01001", D3, 30, 4), ("county", "01001", D1, 20, 2)],
                                   "area_kind string, geoid string, file_date date, cases long, deaths long")
    assert rows_of(reconciliation.published_restatements(published, calendar, series)) == [
        ("2020-04-03-x", "county", "01001", D1, 21, 20, 2, 2), ("2020-04-03-x", "county", "01001", D3, 30, 30, 3, 4),
        ("2020-04-03-x", "metro", "100", D3, 7, None, None, None)]


def test_database_is_built_whole_or_not_at_all(spark, small_folder, scratch):
    report = {r["table_name"]: (r["rows"], r["newest_date"]) for r in database_build(spark, small_folder, scratch).collect()}
    chain = CaseChain(spark, small_folder)
    assert len(report) == 15
    assert report["daily_cases"] == tuple(chain.daily_rows.agg(F.count("*"), F.max("file_date")).first())
    assert report["states"] == (chain.states.count(), None)
    assert report["census_msa_counties"] == (chain.members.count(), None)

    # The same inputs with an area type that nobody knows.
    inputs = pathlib.Path(scratch, "inputs")
    inputs.mkdir()
    for table in pathlib.Path(small_folder).glob("*.parquet"):
        (inputs / table.name).symlink_to(table)
    (inputs / "metro_delineation.parquet").unlink()
    chain.delineation.withColumn("lsad", F.lit("Unknown")).write.parquet(f"{inputs}/metro_delineation.parquet")
    before = {p: p.stat().st_mtime_ns for p in pathlib.Path(scratch).glob("*/*.parquet") if p.parent != inputs}
    with pytest.raises(Exception, match="Unknown"):
        database_build(spark, str(inputs), scratch)
    assert before and before == {p: p.stat().st_mtime_ns for p in before}


def test_update_waits_for_the_gate(spark, small_folder, scratch):
    chain = CaseChain(spark, small_folder)
    newest = dt.date(2023, 3, 9)
    table, export = f"{scratch}/daily", pathlib.Path(scratch, "export")
    load_daily_reports(spark, chain.report_lines, chain.key_rules, table, start=dt.date(2023, 2, 1), end=newest - dt.timedelta(days=1))
    stored = lambda: rows_of(read_stored(spark, table, DAILY_SCHEMA))
    before = stored()
    refused = update_daily(spark, small_folder, table, str(export), gate=F.col("census_keys") < 0).first()
    assert (refused["file_date"], refused["accepted"], refused["loaded_rows"], refused["features"]) == (newest, False, 0, None)
    assert stored() == before and not export.exists()

    accepted = update_daily(spark, small_folder, table, str(export)).first()
    of_day = rows_of(chain.daily_rows.filter(F.col("file_date") == newest))
    assert stored() == sorted(before + of_day, key=str)
    assert (accepted["accepted"], accepted["loaded_rows"], accepted["last_file_date"]) == (True, len(of_day), newest)
    written = spark.read.text(f"{export}/{newest}-cases-healthcare-history.geojson").count()
    assert accepted["features"] == written > 0
    assert json.loads((export / "metadata.json").read_text())["last_file_date"] == str(newest)
