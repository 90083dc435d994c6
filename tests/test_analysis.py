"""Totals by level, backlogs, growth phases and map classes, by worked rows and exhaustive searches.

All names, codes and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from caseatlas.operators import backlogs, classes, phases, totals
from tests.helpers import area_rows, day


def test_totals_of_every_level(spark):
    census = [(1, 0, "Alpha", 1, 2, 100), (9, 0, "Alpha", 8, 8, 999), (2, 0, "Beta", 1, 3, 200), (3, 0, "Gamma", 2, 4, 300), (1, 5, "Alpha", 1, 2, 50)]
    cases = [(day(1), "Alpha", 10, 1), (day(1), "Alpha", 5, None), (day(1), "Beta", 7, 0), (day(1), None, 1, 1), (day(1), "Alfa", None, None),
             (day(3), "Alpha", 12, 2), (day(3), "Beta", 30, 0), (None, "Beta", 99, 99)]
    found = totals.level_totals(spark.createDataFrame(cases, "file_date date, state_name string, cases long, deaths long"), spark.createDataFrame(
        census, "state_num int, county_num int, state string, region int, division int, pop_2018 long"))
    rows = {(r["level"], r["name"], r["file_date"].day): (r["population"], r["cases"], r["deaths"], r["increase"]) for r in found.collect()}
    assert rows == {
        ("nation", "US", 1): (600, 23, 2, 23), ("nation", "US", 3): (600, 42, 2, 19),
        ("region", "1", 1): (300, 22, 1, 22), ("region", "1", 3): (300, 42, 2, 20), ("region", None, 1): (None, 1, 1, 1),
        ("division", "2", 1): (100, 15, 1, 15), ("division", "2", 3): (100, 12, 2, -3), ("division", "3", 1): (200, 7, 0, 7),
        ("division", "3", 3): (200, 30, 0, 23), ("division", None, 1): (None, 1, 1, 1),
        ("state", "Alpha", 1): (100, 15, 1, 15), ("state", "Alpha", 3): (100, 12, 2, -3), ("state", "Beta", 1): (200, 7, 0, 7),
        ("state", "Beta", 3): (200, 30, 0, 23), ("state", None, 1): (None, 1, 1, 1), ("state", "Alfa", 1): (None, None, None, None)}
    alpha = next(r for r in found.collect() if r["name"] == "Alpha" and r["file_date"] == day(3))
    assert (alpha["cases_per_10k_people"], alpha["deaths_per_10k_people"], alpha["increase_per_10k_people"]) == (1200.0, 200.0, -300.0)


def test_backlogs(spark):
    def rows(fips, new, missing=()):
        return [(fips, "A", day(i), int(total)) for i, total in enumerate(np.cumsum(new), 1) if i not in missing]

    steady = [10] * 8
    counties = (rows("held", [*steady, 0, 0, 0, 0, 50, *steady]) + rows("grows", [round(3 * 1.2**i) for i in range(25)])
                # One report too high, put right the next day, is no backlog.
                + rows("typo", [*steady, 500, -490, *steady]) + rows("short", [10, 10, 10, 90, 10, 10])
                # Three days without any report: the cases are spread over the days.
                + rows("gap", [*steady, 10, 10, 10, 250, *steady], missing=(9, 10, 11)) + [("held", "A", None, 5), ("held", "A", day(28), None)])
    found = backlogs.reporting_backlogs(spark.createDataFrame(counties, "fips string, area_name string, file_date date, cases long"))
    assert sorted(map(tuple, found.collect())) == [("gap", "A", day(12), 70.0, 10.0, 240.0), ("held", "A", day(13), 50.0, 10.0, 40.0)]


def splits(size, least):
    """Every way to cut ``size`` points into runs of at least ``least``, as run lengths."""
    if size == 0:
        yield ()
    for first in range(least, size + 1):
        yield from ((first, *rest) for rest in splits(size - first, least))


@pytest.mark.parametrize("seed", range(12))
def test_phases_cost_least_of_all_splits(seed):
    rng = random.Random(seed)
    size = rng.randint(6, 14)
    t = np.cumsum([rng.choice([1, 1, 1, 3]) for _ in range(size)]).astype(float) + 2600
    y = np.cumsum([rng.gauss(0, 1) for _ in range(size)])

    def cost(lengths):
        total, start = 0.0, 0
        for length in lengths:
            part = slice(start, start + length)
            line = np.polyfit(t[part] - t[start], y[part], 1)
            total += 2 + ((np.polyval(line, t[part] - t[start]) - y[part]) ** 2).sum()
            start += length
        return total

    found = phases.cheapest_phases(t, y)
    lengths = [len(list(run)) for _, run in itertools.groupby(found)]
    assert list(found) == sorted(found) and min(lengths) >= 3
    assert cost(lengths) == pytest.approx(min(map(cost, splits(size, 3))))


def test_phases_of_an_area(spark):
    # Cases double every week for five weeks, then halve for five; the newest day of each week decides.
    new = [2**i for i in range(3, 8)] + [2**i for i in range(7, 2, -1)]
    series = {"01001": {7 * i + 1: int(total) for i, total in enumerate([5, *(5 + np.cumsum(new))])}, "01003": {1: 3, 8: 4}, "01005": {71: 9}}
    found = phases.growth_phases(phases.weekly_new_cases(area_rows(spark, series), day(71)))
    rows = {(r["geoid"], r["phase"]): r for r in found.collect()}
    assert set(rows) == {("01001", 1), ("01001", 2), ("01003", 1)}
    rise, fall = rows["01001", 1], rows["01001", 2]
    assert (rise["first_week"], rise["last_week"], rise["weeks"], rise["new_cases"]) == (day(8), day(36), 5, 248.0)
    assert (fall["first_week"], fall["last_week"]) == (day(43), day(71))
    assert rise["rate"] == pytest.approx(math.log(2) / 7) and fall["rate"] == pytest.approx(-math.log(2) / 7)
    assert (rows["01003", 1]["weeks"], rows["01003", 1]["rate"]) == (1, 0.0)


@pytest.mark.parametrize("n_classes", [2, 5, 9])
def test_class_limits_of_any_dates(spark, n_classes):
    rng = random.Random(4)
    rows = [("county", f"{i:05}", day(d), rng.choice([None, 0.0, 1.5, rng.lognormvariate(0, 2), -rng.random()]), None)
            for d in range(1, 9) for i in range(rng.choice([1, 40, 700]))]
    summaries = classes.date_summaries(spark.createDataFrame(rows, "area_kind string, geoid string, file_date date, a double, b double"), ("a", "b")).cache()
    assert summaries.groupBy("file_date").count().agg({"count": "max"}).first()[0] <= 1 / classes.PRECISION * 1.5 + 1
    for first, last in ((None, None), (day(3), day(6)), ("2020-06-08", None), (dt.date(2021, 1, 1), None)):
        values = [v for _, _, d, v, _ in rows if v and (first is None or str(d) >= str(first)) and (last is None or d <= last)]
        found = {(r["metric"], r["class"]): (r["values"], r["upper_limit"]) for r in classes.class_limits(summaries, ("a", "b"), n_classes, first, last).collect()}
        assert set(found) == {(m, k) for m in "ab" for k in range(1, n_classes)}
        limits = [found["a", k][1] for k in range(1, n_classes)]
        assert all(found["a", k][0] == len(values) and found["b", k] == (0, None) for k in range(1, n_classes))
        for k, limit in enumerate(limits, 1) if values else ():
            assert limit in values and limits == sorted(limits)
            assert sum(v < limit for v in values) <= (k / n_classes + 0.01) * len(values)
            assert sum(v <= limit for v in values) >= (k / n_classes - 0.01) * len(values)
        assert values or set(limits) == {None}
