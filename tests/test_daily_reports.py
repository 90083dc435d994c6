"""Daily file parsing, key repair, review findings and date-replacing loads.

All lines, places and codes below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from caseatlas.operators import audit
from caseatlas.plans.loads import DAILY_SCHEMA, backfill, load_daily_reports, read_stored
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sources import daily_reports

T1 = dt.datetime(2020, 4, 2, 8, 0)
T2 = dt.datetime(2020, 4, 3, 8, 0)
BOM = "﻿"

RULES = [("daily_override", "Missouri", "Kansas City", "29095"), ("daily_override", "Utah", "Bear River", "49003"),
         ("daily_override", "Recovered", "", "XXXXX"), ("daily_override", "Nevada", "Nowhere City", "32001"),
         ("allowed_absent", "Utah", "", "49005"), ("ignored", "", "", "66"), ("ignored", "", "", "XXXXX")]


def _lines(spark, files):
    rows = []
    for path, fetched, lines in files:
        rows += [(path, fetched, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, fetched_at timestamp_ntz, line_no int, line string")


def _rules(spark):
    return spark.createDataFrame(RULES, "rule string, state string, county string, fips string")


MAIN = [
    BOM + REPORT_LAYOUTS[3],
    '1001,Autauga,Alabama,US,2020-04-01 22:00:00,32.5,-86.6,"12.9",1,0,11,"Autauga, Alabama, US",1,2',
    ',Kansas City,Missouri,US,4/1/20 22:00,,,7,0,,7,"Kansas City, Missouri, US",,',
    '90049,Bear River,Utah,US,2020-04-01T22:00:00,,,5,0,0,5,x,,',
    '90049,Elsewhere,Utah,US,2020-04-01 22:00:00,,,3,0,2,3,x,,',
    ',,Recovered,US,2020-04-01 22:00:00,,,0,0,40,0,x,,',
    '66,,Guam,US,2020-04-01 22:00:00,,,9,0,0,9,x,,',
    '80001,Out of AL,Alabama,US,2020-04-01 22:00:00,,,2,0,0,2,x,,',
    '01999,Nowhere,Alabama,US,2020-04-01 22:00:00,,,n/a,0,0,1,x,,',
    '1001,,Ontario,Canada,2020-04-01 22:00:00,,,4,0,0,4,x,,',
]


def _files(spark):
    return _lines(spark, [
        ("daily/a/04-01-2020.csv", T1, ["FIPS,Admin2"]),
        ("daily/a/04-01-2020.csv", T2, MAIN),
        ("daily/b/04-01-2020.csv", T1, [REPORT_LAYOUTS[0], "Hubei,China,1/22/2020 17:00,1,0,0"]),
        ("daily/a/04-02-2020.csv", T2, [REPORT_LAYOUTS[2]]),
        ("daily/a/04-03-2020.csv", T2, ["FIPS,Admin2,Unknown", "1,2,3"]),
    ])


def test_header_check(spark):
    rows = {(r["file_path"], r["fetched_at"]): r for r in daily_reports.check_headers(_files(spark)).collect()}
    assert rows[("daily/a/04-01-2020.csv", T2)]["layout"] == 4
    assert rows[("daily/a/04-01-2020.csv", T1)]["accepted"] is False
    assert rows[("daily/a/04-02-2020.csv", T2)]["records"] == 0
    assert rows[("daily/a/04-03-2020.csv", T2)]["layout"] is None


def test_parse_and_repair(spark):
    out = daily_reports.daily_report_rows(_files(spark), _rules(spark)).collect()
    by_county = {(r["state"], r["county"]): r for r in out}
    assert len(out) == 10
    assert by_county[("Alabama", "Autauga")]["fips"] == "01001"
    assert by_county[("Alabama", "Autauga")]["cases"] == 12
    assert by_county[("Missouri", "Kansas City")]["fips"] == "29095"
    assert by_county[("Utah", "Bear River")]["fips"] == "49003"
    assert by_county[("Utah", "Elsewhere")]["fips"] == "90049"
    assert by_county[("Recovered", None)]["fips"] == "XXXXX"
    assert by_county[("Ontario", None)]["fips"] == "1001"
    assert by_county[("Alabama", "Nowhere")]["cases"] is None
    hubei = by_county[("Hubei", None)]
    assert hubei["country"] == "China" and hubei["last_update"] == dt.datetime(2020, 1, 22, 17, 0)


def test_review_findings(spark):
    lines, rules = _files(spark), _rules(spark)
    census = spark.createDataFrame([("01001", "Alabama", "Autauga", 1), ("29095", "Missouri", "Jackson", 1),
                                    ("49003", "Utah", "Box Elder", 1), ("49005", "Utah", "Cache", 1)],
                                   "fips string, state string, county string, county_num int")
    files = daily_reports.accepted_files(lines)
    batch = audit.review_batch(daily_reports.with_key_resolution(daily_reports.parse_records(lines, files), rules))
    unresolved = audit.unresolved_keys(batch).collect()
    assert [(r["county"], r["fips"]) for r in unresolved] == [("Elsewhere", "90049")]
    unknown = [r["fips"] for r in audit.unknown_keys(batch, census, rules).collect()]
    assert unknown == ["01999"]
    cal = audit.batch_calendar(files)
    dates = cal.select("file_date")
    unused = [(r["file_date"], r["state"]) for r in audit.unused_overrides(dates, batch, rules).collect()]
    assert sorted(unused) == [(dt.date(2020, 4, 1), "Nevada"), (dt.date(2020, 4, 2), "Missouri"),
                              (dt.date(2020, 4, 2), "Nevada"), (dt.date(2020, 4, 2), "Recovered"),
                              (dt.date(2020, 4, 2), "Utah")]
    recovered = [(r["state"], r["fips"], r["recovered"]) for r in audit.unexpected_recovered(batch).collect()]
    assert sorted(recovered, key=str) == [("Recovered", "XXXXX", 40), ("Utah", None, 2)]
    history = daily_reports.daily_report_rows(lines, rules)
    matched = audit.matched_pairs(batch, census)
    positives = audit.positive_history(history, census)
    absent = audit.with_last_positive(audit.absent_after_cases(matched, positives, cal, cal.count()), positives)
    got = {(r["file_date"], r["fips"]): r["last_date"] for r in absent.collect()}
    # 04-02 holds a header-only file: every county is absent, and the 04-01 reports are history.
    # A county that never had cases is not listed.
    assert got == {(dt.date(2020, 4, 2), fips): dt.date(2020, 4, 1) for fips in ("01001", "29095", "49003")}
    dropped = {r["fips"] for r in audit.dropped_counties(absent, census, rules).collect()}
    assert dropped == {"01001", "29095", "49003"}
    stale = {(r["file_date"], r["fips"], r["reason"])
             for r in audit.stale_allowlist(dates, matched, absent, census, rules).collect()}
    assert stale == {(dt.date(2020, 4, 1), "49005", "never_had_cases"),
                     (dt.date(2020, 4, 2), "49005", "never_had_cases")}


def test_loads_replace_dates_only(spark, scratch):
    lines, rules = _files(spark), _rules(spark)
    target = f"{scratch}/daily"
    other = spark.createDataFrame([(dt.date(2020, 3, 1), "01001", "US", "Alabama", "Autauga", None, None,
                                    dt.datetime(2020, 3, 1), 1, 0, 0, 1, None),
                                   (dt.date(2020, 4, 2), "01001", "US", "Alabama", "Autauga", None, None,
                                    dt.datetime(2020, 4, 2), 1, 0, 0, 1, None)], DAILY_SCHEMA)
    other.write.partitionBy("file_date").parquet(target)
    loaded = load_daily_reports(spark, lines, rules, target)
    assert loaded == [dt.date(2020, 4, 1), dt.date(2020, 4, 2)]
    first = sorted(map(tuple, read_stored(spark, target, DAILY_SCHEMA).collect()), key=str)
    per_date = {}
    for r in first:
        per_date[r[0]] = per_date.get(r[0], 0) + 1
    # 03-01 had no file and keeps its row; 04-02's file is header-only, so it ends empty.
    assert per_date == {dt.date(2020, 3, 1): 1, dt.date(2020, 4, 1): 10}
    load_daily_reports(spark, lines, rules, target)
    again = sorted(map(tuple, read_stored(spark, target, DAILY_SCHEMA).collect()), key=str)
    assert again == first
    backfill(spark, lines, rules, target, dates=["2020-04-01"])
    assert sorted(map(tuple, read_stored(spark, target, DAILY_SCHEMA).collect()), key=str) == first


def test_corrections_keep_rows(spark):
    rows = spark.createDataFrame([(dt.date(2020, 4, 13), "12091", 5), (dt.date(2020, 4, 14), "12091", 6)],
                                 "file_date date, fips string, cases bigint")
    out = daily_reports.apply_corrections(rows, [("12091", "2020-04-13", "cases", 103)])
    assert [r["cases"] for r in out.orderBy("file_date").collect()] == [103, 6]
    assert out.schema["cases"].dataType.simpleString() == "bigint"
    assert out.filter(F.col("cases") == 103).count() == 1
