"""Phases of steady growth or decline in an area's weekly new cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.operators.growth import growth_rate
from caseatlas.operators.series import AREA

LEAST_WEEKS = 3
PHASE_COST = 2.0


def weekly_new_cases(series: DataFrame, newest) -> DataFrame:
    """New cases ``n`` per area and week, the newest week ending on ``newest``.

    A week's total is the median of its known totals, so a day's wrong report does not count; weeks
    without any are left out, and an area's first week has no new cases.
    """
    week = F.floor(F.datediff(F.lit(newest), F.col("file_date")) / 7).cast("int")
    totals = series.filter(F.col("cases").isNotNull()).groupBy(*AREA, F.date_sub(F.lit(newest), week * 7).alias("week_end")).agg(
        F.median("cases").alias("total"))
    before = F.lag("total").over(Window.partitionBy(*AREA).orderBy("week_end"))
    return totals.withColumn("before", before).filter("before is not null").select(
        *AREA, "week_end", F.greatest(F.col("total") - F.col("before"), F.lit(0.0)).alias("n"))


def fit_costs(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``costs[i, j]``: the squared residuals of the least-squares line through points i to j, j included."""
    size = len(t)
    costs = np.full((size, size), np.inf)
    for i in range(size):
        # Measured from the first point, so that sums of squares stay small.
        dt, dy, count = t[i:] - t[i], y[i:] - y[i], np.arange(1, size - i + 1)
        tt = np.cumsum(dt * dt) - np.cumsum(dt) ** 2 / count
        ty = np.cumsum(dt * dy) - np.cumsum(dt) * np.cumsum(dy) / count
        yy = np.cumsum(dy * dy) - np.cumsum(dy) ** 2 / count
        costs[i, i:] = np.maximum(yy - np.divide(ty * ty, tt, out=np.zeros_like(tt), where=tt > 0), 0)
    return costs


def cheapest_phases(t: np.ndarray, y: np.ndarray, least: int = LEAST_WEEKS, phase_cost: float = PHASE_COST) -> np.ndarray:
    """The phase, from 1, of every point in the split with the least total cost.

    A phase has at least ``least`` points and costs ``phase_cost`` more than its line's squared
    residuals.  Fewer points than that are one phase.
    """
    size = len(t)
    if size < 2 * least:
        return np.ones(size, int)
    costs = fit_costs(t, y) + phase_cost
    best, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0
    for end in range(least, size + 1):
        totals = best[:end - least + 1] + costs[:end - least + 1, end - 1]
        start[end] = np.argmin(totals)
        best[end] = totals[start[end]]
    firsts, end = np.zeros(size, int), size
    while end:
        end = start[end]
        firsts[end] = 1
    return np.cumsum(firsts)


def growth_phases(weekly: DataFrame, least: int = LEAST_WEEKS, phase_cost: float = PHASE_COST) -> DataFrame:
    """One row per area and phase of :func:`weekly_new_cases`, with its weeks, new cases and growth rate.

    A task splits one area at a time, whose weeks are bounded by the calendar.
    """
    def split(area: pd.DataFrame) -> pd.DataFrame:
        area = area.sort_values("week_end")
        t = pd.to_datetime(area["week_end"]).to_numpy().astype("datetime64[D]").astype(float) / 7
        return area.assign(phase=cheapest_phases(t, np.log1p(area["n"].to_numpy()), least, phase_cost))

    rows = weekly.groupBy(*AREA).applyInPandas(split, "area_kind string, geoid string, week_end date, n double, phase int")
    keys = [*AREA, "phase"]
    spans = rows.groupBy(*keys).agg(F.min("week_end").alias("first_week"), F.max("week_end").alias("last_week"),
                                    F.count(F.lit(1)).alias("weeks"), F.sum("n").alias("new_cases"))
    rates = growth_rate(rows.select(*keys, F.unix_date("week_end").alias("t"), "n"), keys)
    return spans.join(rates.select(*keys, "rate"), keys)
