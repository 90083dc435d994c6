"""Tables that change group by group: the stored series after republished files, and live county totals.

File copies are made up for the tests, or taken from the test tables in part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseatlas.functions.parsing import file_date_of_path
from caseatlas.plans.chain import CaseChain
from caseatlas.plans.queries import gap_filled_series
from caseatlas.plans.refresh import refresh_series, series_tables, store_series
from caseatlas.rules import REPORT_LAYOUTS
from caseatlas.sinks.versions import VersionedTables
from caseatlas.streaming.county_totals import county_board, day_totals, keep_county_totals, read_board


def test_groups_are_replaced_and_removed(spark, scratch):
    tables = VersionedTables(spark, scratch, {"t": ("k",), "u": ("k",)})
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    state = lambda name: sorted(map(tuple, tables.read(name).collect()), key=str)
    tables.replace({"t": (frame([("a", 1), ("a", 2), ("b", 3), (None, 4)]), None), "u": (frame([("x", 1)]), None)})
    tables.replace({"t": (frame([("a", 9)]), frame([("a", 0), ("b", 0)]))})
    assert state("t") == [("a", 9), (None, 4)] and state("u") == [("x", 1)]
    # Rows of a version that was never finished do not count.
    frame([("a", 7)]).write.parquet(f"{scratch}/t/rows/version=3")
    assert state("t") == [("a", 9), (None, 4)]


def same_series(spark, folder, target):
    full = gap_filled_series(spark, folder)
    stored = series_tables(spark, target).read("series").select(*full.columns)
    return full.exceptAll(stored).isEmpty() and stored.exceptAll(full).isEmpty()


def test_refreshed_series_equals_a_rebuild(spark, small_folder, scratch):
    early, chain = CaseChain(spark, small_folder), CaseChain(spark, small_folder)
    first = chain.report_lines.groupBy("file_path").agg(F.min("fetched_at").alias("fetched_at"))
    early.report_lines = chain.report_lines.join(first, ["file_path", "fetched_at"], "left_semi")
    store_series(early, scratch)
    before = series_tables(spark, scratch).read("series").cache()
    before.count()
    changes = refresh_series(spark, small_folder, scratch).cache()
    assert same_series(spark, small_folder, scratch)
    after = gap_filled_series(spark, small_folder)
    keys = ["area_kind", "geoid", "file_date"]
    differing = before.select(*keys, "cases", "deaths").exceptAll(after.select(*keys, "cases", "deaths"))
    assert changes.filter("change <> 'added'").count() == differing.count() > 0
    assert refresh_series(spark, small_folder, scratch).isEmpty()


def test_a_new_report_date_reaches_every_area(spark, small_folder, scratch):
    chain = CaseChain(spark, small_folder)
    missing = file_date_of_path("file_path").isin(dt.date(2021, 3, 3), dt.date(2023, 3, 9))
    chain.report_lines = chain.report_lines.filter(~missing)
    store_series(chain, scratch)
    changes = refresh_series(spark, small_folder, scratch)
    assert {tuple(r) for r in changes.select("file_date", "change").distinct().collect()} >= {
        (dt.date(2021, 3, 3), "added"), (dt.date(2023, 3, 9), "added")}
    assert same_series(spark, small_folder, scratch)


LINES = "file_path string, fetched_at timestamp, line_no int, line string"
RULES = "rule string, state string, county string, fips string"


def copy(month_day, fetched, *records):
    path, at = f"x/{month_day}-2020.csv", dt.datetime(2020, 6, fetched)
    texts = [REPORT_LAYOUTS[3], *(f"{fips},A,Alpha,{country},2020-04-01 22:00:00,,,{cases},{deaths},0,0,x,," for fips, country, cases, deaths in records)]
    return [(path, at, n, text) for n, text in enumerate(texts, 1)]


ARRIVALS = [
    # A later copy comes first; the older one of the same file changes no total, yet shows the revision.
    copy("04-02", 5, ("01001", "US", 7, 1), ("01001", "US", 3, ""), ("1003", "US", 5, 0), ("", "US", 9, 9), ("01007", "XX", 9, 9)),
    copy("04-02", 2, ("01001", "US", 6, 1), ("01003", "US", 5, 0), ("01009", "US", 1, 0)),
    copy("04-01", 9, ("01001", "US", 4, 0), ("01003", "US", "", "")),
    copy("03-30", 1, ("01009", "US", 2, 2), ("01009", "US", 2, "")),
]
BOARD = [("01001", dt.date(2020, 4, 2), 10, 1, 6, 1), ("01003", dt.date(2020, 4, 2), 5, 0, None, 0), ("01009", dt.date(2020, 3, 30), 4, 2, None, 1)]


def test_board_of_all_copies(spark):
    lines = spark.createDataFrame([line for lines in ARRIVALS for line in lines], LINES)
    board = county_board(day_totals(lines, spark.createDataFrame([], RULES)))
    assert sorted(map(tuple, board.collect())) == BOARD


def test_board_after_a_stop_and_late_copies(spark, scratch):
    rules = spark.createDataFrame([], RULES)
    source, target = f"{scratch}/source", f"{scratch}/target"
    for lines in ARRIVALS:
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LINES).parquet(source)
        keep_county_totals(spark, stream, rules, target, f"{scratch}/checkpoint", f"{scratch}/landing").awaitTermination()
    assert sorted(map(tuple, read_board(spark, target).collect())) == BOARD
