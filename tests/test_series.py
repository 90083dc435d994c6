"""Series rules on hand-made areas: gap fill, increases, weekly change, packing."""

from pyspark.sql import functions as F

from caseatlas.operators import series as ts
from caseatlas.operators.ratios import with_display_ratios, with_net_ratios
from tests.helpers import area_rows, day


def _filled(spark, data):
    rows = area_rows(spark, data)
    return ts.fill_gaps(rows, ts.report_calendar(rows, None))


def _by_day(df, geoid, col):
    got = df.filter(F.col("geoid") == geoid).orderBy("file_date").select("file_date", col).collect()
    return {(r["file_date"] - day(1)).days + 1: r[col] for r in got}


def _base(skip=(), start=1):
    out = {}
    for d in range(start, 17):
        if d not in skip:
            out[d] = 10 * d if d <= 9 else 90 + 15 * (d - 9)
    return out


def _rate(spark, data, zero_before_gap=True):
    filled = _filled(spark, data)
    scored = ts.with_rate_change(ts.with_weekly_averages(ts.with_increases(filled), zero_before_gap))
    got = _by_day(scored.filter(F.col("new_rate_change").isNotNull()), "00001", "new_rate_change")
    newest_first = [got[d] for d in sorted(got, reverse=True)]
    return newest_first


FULL = {d: 1 for d in range(1, 17)}


def test_weekly_change_cases(spark):
    assert _rate(spark, {"00001": _base(), "00002": FULL}) == [0.5, 0.43, 1.0]
    assert _rate(spark, {"00001": _base(skip={12}), "00002": FULL}) == [0.29, 0.21, 1.0]
    assert _rate(spark, {"00001": _base(skip={12}), "00002": FULL}, zero_before_gap=False) == [0.5, 0.43, 1.0]
    no_12 = {d: 1 for d in range(1, 17) if d != 12}
    assert _rate(spark, {"00001": _base(skip={12}), "00002": no_12}) == [0.75, 0.67, 1.0]
    no_9 = {d: 1 for d in range(1, 17) if d != 9}
    assert _rate(spark, {"00001": _base(skip={9}), "00002": no_9}) == []
    assert _rate(spark, {"00001": _base(start=7), "00002": FULL}) == [1.0]
    assert _rate(spark, {"00001": _base(start=10), "00002": FULL}) == []
    assert _rate(spark, {"00001": {d: 100 for d in range(1, 17)}, "00002": FULL}) == []


def test_ratio_families(spark):
    rows = area_rows(spark, {"00001": {1: (100, 10)}}, population=50000, staffed=20, icu=0)
    filled = ts.with_increases(ts.fill_gaps(rows, ts.report_calendar(rows, None)))
    shown = with_display_ratios(filled).first()
    net = with_net_ratios(filled).first()
    for r in (shown, net):
        assert r["cases_per_10k_people"] == 20.0 and r["deaths_per_case"] == 0.1
        assert r["cases_per_icu_bed"] is None
    assert shown["cases_per_bed"] == 5.0 and net["cases_per_bed"] == 4.5
