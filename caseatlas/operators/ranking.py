"""Snapshots of all areas on one date, area selection, rankings and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.operators.ratios import DISPLAY_RATIOS
from caseatlas.operators.series import AREA
from caseatlas.operators.sizing import broadcast_if_short, broadcast_if_small
from caseatlas.rules import TOP_N

STATIC_COLUMNS = ("area_name", "area_type", "population", "num_hospitals", "staffed_beds", "icu_beds")
DATED_COLUMNS = ("file_date", "cases", "deaths", "increase", "deaths_increase", "new_rate_change",
                 "cases_per_10k_people", "deaths_per_10k_people", "increase_per_10k_people",
                 "deaths_per_case", "cases_per_bed", "cases_per_icu_bed", "increase_per_icu_bed")
SNAPSHOT_COLUMNS = AREA + STATIC_COLUMNS + DATED_COLUMNS
# Columns of the comparison table, in display order.
REPORT_COLUMNS = ("area", "cases", "cases_per_10k_people", "increase", "increase_per_10k_people",
                  "new_rate_change", "deaths", "deaths_increase", "deaths_per_10k_people",
                  "deaths_per_case", "cases_per_icu_bed", "population", "increase_per_icu_bed")


def snapshot_at(series: DataFrame, date) -> DataFrame:
    """Every area's values on ``date``; static fields from its newest row.

    ``series`` carries signed increases (as ``increase`` and
    ``deaths_increase``), ``new_rate_change`` and the display ratios.
    Date-dependent columns are NULL when the area has no row on ``date``.
    """
    day = F.lit(date).cast("date")
    static = series.filter(F.col("position") == 0).select(*AREA, *STATIC_COLUMNS)
    dated = series.filter(F.col("file_date") == day).select(*AREA, *DATED_COLUMNS[1:])
    return (static.join(dated, list(AREA), "left")
            .withColumn("file_date", day)
            .select(*SNAPSHOT_COLUMNS))


def valid_ids(ids) -> bool:
    """A selection is valid when non-empty and every id is 1-99999 in ASCII digits."""
    if not ids:
        return False
    return all(isinstance(i, str) and i.isascii() and i.isdigit() and 1 <= int(i) <= 99999 for i in ids)


def select_areas(snapshot: DataFrame, ids) -> DataFrame:
    """Snapshot rows of the listed ids with the 0-based position of each id's first
    occurrence; no rows when the list is invalid.  The list is a user
    parameter, broadcast when it is within the broadcast row bound."""
    spark = snapshot.sparkSession
    if not valid_ids(ids):
        return snapshot.limit(0).select(F.lit(0).alias("position"), *snapshot.columns)
    first = {}
    for pos, i in enumerate(ids):
        first.setdefault(i, pos)
    chosen = spark.createDataFrame([(i, p) for i, p in first.items()], "geoid string, position int")
    return (snapshot.join(broadcast_if_short(chosen, len(first)), "geoid")
            .select("position", *snapshot.columns))


def select_every_area(snapshot: DataFrame) -> DataFrame:
    """:func:`select_areas` with the list of every snapshot id in text order.

    The list is never built on the driver.  An id's position is its index
    among the distinct ids: ids are ranked within groups sharing their first
    two characters (at most 1,000 five-digit ids share one), and each group
    is offset by the number of ids in the groups before it, taken from a
    table with one row per group.  Ids outside 1-99999 are left out.
    """
    number = F.col("geoid").try_cast("decimal(38,0)")
    valid = F.col("geoid").rlike("^[0-9]+$") & number.isNotNull() & (number >= 1) & (number <= 99999)
    ids = snapshot.select("geoid").distinct().filter(valid).withColumn("_group", F.substring("geoid", 1, 2))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ids.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
               .select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    ranked = ids.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy("geoid")))
    positions = ranked.join(broadcast_if_small(offsets), "_group").select(
        "geoid", (F.col("_offset") + F.col("_rank") - 1).cast("int").alias("position"))
    return snapshot.join(positions, "geoid").select("position", *snapshot.columns)


def top_areas(snapshot: DataFrame, metric: str, n: int = TOP_N, largest: bool = True) -> DataFrame:
    """The first ``n`` areas by ``metric``, with ``rank`` 1..n.

    Largest first puts NULLs last; smallest first drops them.  Ties go by
    ``area_kind`` then ``geoid``.  ``orderBy().limit()`` becomes a per-task
    top-n merged once, so no task sees more than ``n`` rows per input split.
    """
    value = F.col(metric)
    rows = snapshot if largest else snapshot.filter(value.isNotNull())
    order = [value.desc_nulls_last() if largest else value.asc(), F.col("area_kind"), F.col("geoid")]
    top = rows.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank).withColumn("value", value.cast("double"))


def metric_score(values: DataFrame, hi, lo=None, mode: str = "log") -> DataFrame:
    """Score ``value`` in [0, 1] between ``lo`` (default 0) and ``hi``.

    ``hi`` and ``lo`` are columns or numbers.  NULL and 0 get no score and a
    negative value 0.  In log mode value and ``hi`` become ``ln(x + 1)``,
    ``lo`` too when above 1.
    """
    v = F.col("value").cast("double")
    hi = hi if isinstance(hi, F.Column) else F.lit(hi)
    lo = F.lit(0.0) if lo is None else (lo if isinstance(lo, F.Column) else F.lit(lo))
    hi, lo = hi.cast("double"), lo.cast("double")
    if mode == "log":
        v_s, hi_s = F.log1p(v), F.log1p(hi)
        lo_s = F.when(lo > 1, F.log1p(lo)).otherwise(lo)
    elif mode == "linear":
        v_s, hi_s, lo_s = v, hi, lo
    else:
        raise ValueError(f"unknown scale mode {mode!r}")
    score = (F.when(v.isNull() | (v == 0), F.lit(None).cast("double"))
             .when(v < 0, F.lit(0.0))
             .when(v_s <= lo_s, F.lit(0.0))
             .when(v_s >= hi_s, F.lit(1.0))
             .otherwise(F.try_divide(v_s - lo_s, hi_s - lo_s)))
    return values.withColumn("score", score)


__all__ = ["DISPLAY_RATIOS", "SNAPSHOT_COLUMNS", "REPORT_COLUMNS", "snapshot_at", "valid_ids",
           "select_areas", "select_every_area", "top_areas", "metric_score"]
