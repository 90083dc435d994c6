"""Table refreshes, streamed batches, long histories and reports, with rows worked out by hand.

All lines, places, codes and features below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from caseatlas.operators import diff, series
from caseatlas.plans import queries
from caseatlas.plans.loads import DAILY_SCHEMA, load_daily_reports, read_stored
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sinks.tables import read_table, replace_dates, write_table
from caseatlas.sources.features import unknown_outlines
from caseatlas.streaming.ingest import ReportIngest
from tests.helpers import area_rows

FIRST, LATER = dt.datetime(2020, 4, 9, 8), dt.datetime(2020, 4, 10, 8)


def lines(spark, *files):
    return spark.createDataFrame([(path, at, k + 1, text) for path, at, texts in files for k, text in enumerate(texts)],
                                 "file_path string, fetched_at timestamp_ntz, line_no int, line string")


def no_rules(spark):
    return spark.createDataFrame([], "rule string, state string, county string, fips string")


def record(fips, cases):
    return f"{fips},Place,Alabama,US,2020-04-01 22:00:00,,,{cases},0,0,0,x,,"


def filled(spark, days):
    area = area_rows(spark, {"01001": days})
    return series.with_increases(series.fill_gaps(area, series.report_calendar(area, None)))


def test_recent_increases_reach_past_the_published_history(spark):
    rows = filled(spark, {d: d * (d + 1) // 2 for d in range(1, 501)})
    got = series.recent_increases(rows, position=450, size=500, n=4).collect()
    assert [r["increases"] for r in got] == [[47, 48, 49, 50]]


def test_weekly_report_example(spark):
    cases = {d: 10 * d if d <= 9 else 90 + 15 * (d - 9) for d in range(1, 17)}
    rows = filled(spark, cases)
    newest = rows.agg(F.max("file_date")).first()[0]
    got = [(r["days"], r["new_cases"], r["weekly_change"]) for r in series.weekly_report(rows, newest).orderBy(F.desc("week_end")).collect()]
    assert got == [(7, 105, 0.5), (7, 70, 1.0), (2, 20, None)]


def test_full_refresh_drops_old_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    write_table(rows, f"{scratch}/t", partition_by=["p"])
    write_table(rows.filter("v = 1"), f"{scratch}/t", partition_by=["p"])
    assert [r["v"] for r in read_table(spark, f"{scratch}/t", rows.schema).collect()] == [1]


def test_replaced_dates_leave_persisted_rows_to_their_owner(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    day = dt.date(2020, 4, 1)
    rows = spark.createDataFrame([(1, day), (2, day)], "v int, file_date date").mapInArrow(counted, "v int, file_date date").persist()
    replace_dates(spark, rows, f"{scratch}/t", [day])
    assert rows.count() == 2 and made.value == 2
    rows.unpersist()


def test_load_of_header_only_files_into_a_new_table(spark, scratch):
    load_daily_reports(spark, lines(spark, ("daily/a/04-01-2020.csv", FIRST, [REPORT_LAYOUTS[3]])), no_rules(spark), f"{scratch}/t")
    assert read_stored(spark, f"{scratch}/t", DAILY_SCHEMA).count() == 0


def test_streamed_batches(spark, scratch):
    census = spark.createDataFrame([(3, 6, 1, 1, "01001", "Alabama", "Autauga", 10), (3, 6, 1, 3, "01003", "Alabama", "Baldwin", 10)],
                                   "region int, division int, state_num int, county_num int, fips string, state string, county string, pop_2018 bigint")
    places = [f"{scratch}/{name}" for name in ("target", "landing", "findings")]
    ingest = ReportIngest(spark, no_rules(spark), census, *places, gate=F.col("unexpected_recovered") < 5)
    head = REPORT_LAYOUTS[3]
    ingest.process(lines(spark, ("daily/a/04-01-2020.csv", FIRST, [head, record("01001", 5), record("01003", 7)]),
                         ("daily/a/04-02-2020.csv", FIRST, [head, record("01001", 6)])), 0)
    stored = lambda: {(r["file_date"].day, r["fips"]) for r in read_stored(spark, places[0], DAILY_SCHEMA).collect()}
    assert stored() == {(1, "01001"), (1, "01003"), (2, "01001")}
    # The county missing on the second date reported on the first one, which came in the same batch.
    dropped = spark.read.parquet(f"{places[2]}/dropped_counties").collect()
    assert [(r["file_date"].day, r["fips"]) for r in dropped] == [(2, "01003")]
    ingest.process(lines(spark, ("daily/a/04-02-2020.csv", LATER, ["Some,Other,Header", "1,2,3"])), 1)
    assert stored() == {(1, "01001"), (1, "01003")}


def test_property_values_compare_as_json_numbers(spark):
    values = [("1", "1.0", True), ("1e0", "1", True), ("[100]", "[1e2]", True), ("9007199254740993", "9007199254740992", False),
              ("0.1", "0.10", True), ("[1, 2]", "[1, 3]", False), ('"1"', "1", False), ('{"a": 5.0}', '{"a": 5}', True)]
    text = '{"properties": {"id": "%d", "x": %s}}'
    rows = [(side, k, text % (k, pair[place])) for place, side in enumerate("ab") for k, pair in enumerate(values)]
    rows.append(("a", 99, '{"properties": {"id": "99", "id": "98"}}'))
    published = spark.createDataFrame(rows, "export_name string, line_no int, feature string")
    left, right = (diff.feature_rows(published, side) for side in "ab")
    changed = {r["line_no"] for r in diff.property_diff(left, right).collect()}
    assert changed == {k for k, (_, _, same) in enumerate(values) if not same}
    assert [r["line_no"] for r in diff.key_diff(left, right).filter("status = 'keyless'").collect()] == [99]


def test_unknown_outlines(spark):
    feature = '{"type": "Feature", "properties": {%s}}'
    outline = '"USE": "STATE_OUTLINE"'
    rows = [feature % p for p in (f'{outline}, "GEOID": "01"', f'{outline}, "GEOID": "1", "NAME": "X"', f'{outline}, "GEOID": "01 "',
                                  outline, '"GEOID": "77"', '"USE": "STATE", "GEOID": "77"')] * 2
    table = spark.createDataFrame([("r", k, f) for k, f in enumerate(rows)], "source string, line_no bigint, feature string")
    codes = spark.createDataFrame([("01", "Alabama")], "state_code string, state string")
    got = {(r["line_no"], r["geoid"], r["name"]) for r in unknown_outlines(table, codes).collect()}
    assert got == {(k + n, g, x) for n in (0, 6) for k, g, x in ((1, "1", "X"), (2, "01 ", None), (3, None, None))}


def test_loads_replace_their_tables(spark, small_folder, scratch):
    for load in (queries.census_load, queries.hospital_load, queries.metro_hierarchy_load, queries.labor_area_load):
        target = f"{scratch}/{load.__name__}"
        first = load(spark, small_folder, target).count()
        assert load(spark, small_folder, target).count() == first > 0
