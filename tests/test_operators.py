"""Capacity, allocation, scaling, growth, ranking and export comparison on hand-made rows."""

import math

from caseatlas.operators import capacity, diff, growth, ranking


def test_county_capacity_weighting(spark):
    rows = [(1, "01001", "A", "S", 100, 80, 10, 0.5), (2, "01001", "A", "S", 300, 250, 30, 0.75),
            (3, "01001", "A", "S", 50, 40, None, None), (4, "02001", "B", "S", 0, 5, None, 0.5)]
    df = spark.createDataFrame(rows, "objectid bigint, fips string, county_name string, state_name string, "
                                     "num_licensed_beds bigint, num_staffed_beds bigint, num_icu_beds bigint, "
                                     "bed_utilization double")
    out = {r["fips"]: r for r in capacity.county_capacity(df).collect()}
    a = out["01001"]
    assert (a["num_hospitals"], a["licensed_beds"], a["staffed_beds"], a["icu_beds"]) == (3, 450, 370, 40)
    assert a["combined_bed_utilization"] == 0.6875
    assert out["02001"]["combined_bed_utilization"] is None and out["02001"]["icu_beds"] is None


def test_log_scaling(spark):
    df = spark.createDataFrame([(v,) for v in (9.0, 99.0, 500.0, -3.0, 0.0, None)], "value double")
    got = [r["score"] for r in ranking.metric_score(df, 99.0).collect()]
    assert got[1:] == [1.0, 1.0, 0.0, None, None]
    assert abs(got[0] - 0.5) < 1e-12
    linear = [r["score"] for r in ranking.metric_score(df, 100.0, 10.0, mode="linear").collect()]
    assert linear[:4] == [0.0, 89.0 / 90.0, 1.0, 0.0]


def test_growth_rate_examples(spark):
    series = {"a": [1, 2, 4, 8], "b": [1, 4, 0, 9], "c": [0, 0, 0, 5], "d": [0, 0, 0, 0]}
    rows = [(k, t, n) for k, ns in series.items() for t, n in enumerate(ns)]
    df = spark.createDataFrame(rows, "k string, t int, n bigint")
    out = {r["k"]: r for r in growth.growth_rate(df, ["k"]).collect()}
    assert round(out["a"]["rate"], 6) == round(math.log(2), 6)
    assert round(out["b"]["rate"], 6) == 0.626943
    assert out["c"]["rate"] == 0.0 and out["d"]["rate"] == 0.0 and out["d"]["points"] == 0


def test_ranking_nulls(spark):
    snap = spark.createDataFrame([("county", "a", 3.0), ("county", "b", None), ("county", "c", 7.0)],
                                 "area_kind string, geoid string, m double")
    big = [r["geoid"] for r in ranking.top_areas(snap, "m", 25, True).orderBy("rank").collect()]
    small = [r["geoid"] for r in ranking.top_areas(snap, "m", 25, False).orderBy("rank").collect()]
    assert big == ["c", "a", "b"] and small == ["a", "c"]


def test_selection_validity():
    assert ranking.valid_ids(["01001", "10000"])
    assert not ranking.valid_ids([]) and not ranking.valid_ids(["0"]) and not ranking.valid_ids(["100000"])
    assert not ranking.valid_ids(["12a"]) and not ranking.valid_ids(["١٢"])


def test_property_diff_examples(spark):
    def side(props):
        return spark.createDataFrame(
            [("e", i + 1, '{"type":"Feature","properties":{"id":"k%d",%s}}' % (i, p)) for i, p in enumerate(props)],
            "export_name string, line_no bigint, feature string")
    left = ['"cases":1', '"cases":1', '"cases_history":[1]', '"cases_history":[]', '"x":0', '"date_history":["x"]']
    right = ['"cases":1.0', '"cases":2', '"cases_history":[2]', '"x":0', '"x":0,"cases_history":[]', '"x":1']
    lf, rf = diff.feature_rows(side(left), "e"), diff.feature_rows(side(right), "e")
    found = {(r["key"], r["property"], r["kind"]) for r in diff.property_diff(lf, rf).collect()}
    assert found == {("k1", "cases", "changed"), ("k3", "x", "missing_from_left"),
                     ("k4", "cases_history", "missing_from_left"), ("k5", "x", "missing_from_left")}
    summary = diff.diff_summary(lf, rf).first()
    assert (summary["different"], summary["equal"]) == (4, 2)


def test_numbers_within_texts_are_compared_as_text(spark):
    def side(props):
        return spark.createDataFrame([("e", 1, '{"properties":{"id":"k",%s}}' % props)],
                                     "export_name string, line_no bigint, feature string")
    left = r'"a":"x,1.0,y","b":[1.0,"2.0"],"c":{"n":3.0,"t":"\",4.0,"},"d":["x,5.0,"]'
    right = r'"a":"x,1,y","b":[1,"2.0"],"c":{"t":"\",4.0,","n":3},"d":["x,5,"]'
    found = diff.property_diff(diff.feature_rows(side(left), "e"), diff.feature_rows(side(right), "e")).collect()
    assert {(r["property"], r["kind"]) for r in found} == {("a", "changed"), ("d", "changed")}


def test_key_diff_last_duplicate_wins(spark):
    left = spark.createDataFrame([("l", 1, '{"properties":{"id":"a"}}'), ("l", 2, '{"properties":{}}')],
                                 "export_name string, line_no bigint, feature string")
    right = spark.createDataFrame([("r", 1, '{"properties":{"GEOID":"a"}}'), ("r", 5, '{"properties":{"id":"a"}}'),
                                   ("r", 6, '{"properties":{"id":"b"}}')],
                                  "export_name string, line_no bigint, feature string")
    rows = {(r["side"], r["line_no"]): (r["status"], r["match_line_no"])
            for r in diff.key_diff(diff.feature_rows(left, "l"), diff.feature_rows(right, "r")).collect()}
    assert rows[("left", 1)] == ("matched", 5) and rows[("left", 2)] == ("keyless", None)
    assert rows[("right", 6)] == ("only_here", None) and rows[("right", 1)] == ("matched", 1)


def test_every_area_selection_matches_the_listed_selection(spark):
    # Ids spread over several two-character groups, a county and a metro sharing
    # one id, short ids and a leading zero.
    rows = [("county", g, f"Area {g}") for g in ("01001", "01003", "02010", "9", "10180", "36061", "00501")]
    rows += [("metro", "10180", "Metro 10180"), ("metro", "35620", "Metro 35620")]
    snap = spark.createDataFrame(rows, "area_kind string, geoid string, area_name string")
    ids = sorted({g for _, g, _ in rows})
    listed = {(r["area_kind"], r["geoid"]): r["position"] for r in ranking.select_areas(snap, ids).collect()}
    every = {(r["area_kind"], r["geoid"]): r["position"] for r in ranking.select_every_area(snap).collect()}
    assert every == listed
    assert every[("county", "00501")] == 0 and every[("metro", "10180")] == every[("county", "10180")]


def test_every_area_selection_leaves_invalid_ids_out(spark):
    snap = spark.createDataFrame([("county", "01001"), ("county", "00000"), ("metro", "x1")],
                                 "area_kind string, geoid string")
    assert [(r["position"], r["geoid"]) for r in ranking.select_every_area(snap).collect()] == [(0, "01001")]
    assert ranking.select_areas(snap, ["01001", "00000"]).count() == 0


def test_property_diff_compares_numbers_by_value(spark):
    def side(props):
        return spark.createDataFrame(
            [("e", i + 1, '{"properties":{"id":"k%d",%s}}' % (i, p)) for i, p in enumerate(props)],
            "export_name string, line_no bigint, feature string")
    left = ['"cases":100', '"cases":0.5', '"cases":"1"', '"cases":{"a":1}', '"cases":null']
    right = ['"cases":1e2', '"cases":0.50', '"cases":1', '"cases":{"a":1}', '"cases":0']
    lf, rf = diff.feature_rows(side(left), "e"), diff.feature_rows(side(right), "e")
    found = {(r["key"], r["property"], r["kind"]) for r in diff.property_diff(lf, rf).collect()}
    assert found == {("k2", "cases", "changed"), ("k4", "cases", "changed")}
