"""Per-area time series over the report calendar.

All windows here are partitioned by area and ordered by date, so they
share one shuffle, and each partition holds at most one row per calendar
date.  Ranges are over ``unix_date(file_date)``, so a week is seven
calendar days even when the calendar has holes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseatlas.functions.numeric import round_2, zero_floor
from caseatlas.rules import MAX_HISTORY
from caseatlas.operators.sizing import broadcast_if_small

AREA = ("area_kind", "geoid")
SERIES_COLUMNS = (
    "area_kind", "geoid", "file_date", "position", "is_filled", "area_name", "area_type",
    "population", "cases", "deaths", "num_hospitals", "licensed_beds", "staffed_beds", "icu_beds",
    "combined_bed_utilization",
)


def by_area() -> Window:
    return Window.partitionBy(*AREA)


def in_date_order() -> Window:
    return Window.partitionBy(*AREA).orderBy("file_date")


def _day() -> Column:
    return F.unix_date(F.col("file_date"))


def day_range(start: int, end: int) -> Window:
    return Window.partitionBy(*AREA).orderBy(_day()).rangeBetween(start, end)


def report_calendar(area_rows: DataFrame, max_history: int | None = MAX_HISTORY) -> DataFrame:
    """Distinct report dates, newest at position 0, holes kept as holes.

    With ``max_history`` set, positions 0 to ``max_history`` are kept.  The
    calendar has one row per report date, so ordering it in one partition is
    cheap whatever the size of the facts.
    """
    dates = area_rows.filter(F.col("file_date").isNotNull()).select("file_date").distinct()
    ranked = dates.select("file_date", (F.row_number().over(Window.orderBy(F.desc("file_date"))) - 1)
                          .cast("int").alias("position"))
    if max_history is not None:
        ranked = ranked.filter(F.col("position") <= max_history)
    return ranked


def fill_gaps(area_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Carry each area's last report forward over calendar dates it skipped.

    Every area gets one row per calendar date from its first report to the
    newest date.  Each observed row is repeated over the positions up to the
    area's next report (``explode(sequence)``), then dated by an equi-join to
    the calendar, broadcast after a size check: it holds one row per report
    date.
    Observed NULLs stay NULL; ``is_filled`` marks the copies.
    """
    cal = broadcast_if_small(calendar.select("file_date", "position"))
    observed = area_rows.filter(F.col("file_date").isNotNull()).join(cal, "file_date")
    nxt = F.lead("position").over(in_date_order())
    # A repeated (area, date) row fills only its own date instead of failing.
    observed = observed.withColumn("_until", F.least(F.coalesce(nxt + 1, F.lit(0)), F.col("position")))
    spread = (observed
              .withColumn("_at", F.explode(F.sequence(F.col("position"), F.col("_until"), F.lit(-1))))
              .withColumn("is_filled", F.col("_at") != F.col("position"))
              .drop("file_date", "position", "_until")
              .withColumnRenamed("_at", "position"))
    dated = spread.join(cal, "position")
    return dated.select(*SERIES_COLUMNS)


def with_increases(series: DataFrame) -> DataFrame:
    """Add clamped and signed daily increases of cases and deaths.

    Clamped (``increase``, ``deaths_increase``): totals with NULL and
    negatives read as 0, differenced and floored at 0; the first row's
    increase is its total.  Signed (``signed_increase``,
    ``signed_deaths_increase``), as shown to users: NULL unless today's total
    is above 0; today minus yesterday when yesterday is above 0; else today.
    """
    w = in_date_order()
    out = series
    for total, clamped, signed in (("cases", "increase", "signed_increase"),
                                   ("deaths", "deaths_increase", "signed_deaths_increase")):
        v = zero_floor(F.col(total))
        today, yesterday = F.col(total), F.lag(total).over(w)
        out = out.withColumns({
            clamped: F.greatest(v - F.coalesce(F.lag(v).over(w), F.lit(0)), F.lit(0)).cast("bigint"),
            signed: F.when(today > 0, F.when(yesterday > 0, today - yesterday).otherwise(today))
            .cast("bigint"),
        })
    return out


def with_weekly_averages(series: DataFrame, zero_before_gap: bool = True) -> DataFrame:
    """Add mean daily new cases over (d-7, d] and (d-14, d-7].

    Means divide by the number of the area's rows in the window.  With
    ``zero_before_gap`` an observed row followed by a filled row counts as
    0, as in the published maps, where the copy overwrote the original.
    Expects :func:`with_increases` columns.
    """
    base = F.col("increase").cast("double")
    if zero_before_gap:
        next_filled = F.coalesce(F.lead("is_filled").over(in_date_order()), F.lit(False))
        base = F.when(~F.col("is_filled") & next_filled, F.lit(0.0)).otherwise(base)
    out = series.withColumn("_base", base)
    return out.withColumns({
        "current_week_avg": F.avg("_base").over(day_range(-6, 0)),
        "prior_week_avg": F.avg("_base").over(day_range(-13, -7)),
        "_has_week_ago": F.count(F.lit(1)).over(day_range(-7, -7)) > 0,
        "_has_two_weeks_ago": F.count(F.lit(1)).over(day_range(-14, -14)) > 0,
    }).drop("_base")


def with_rate_change(series: DataFrame) -> DataFrame:
    """Add ``new_rate_change``, the week-over-week change in new cases.

    Walking an area's dates from newest to oldest, a date without a row a
    week earlier stops the walk with no value; without one two weeks
    earlier it stops with 1.0; a prior week mean below 1 stops with no
    value; otherwise the change is rounded to 2 decimals and the walk goes
    on.  Dates older than the newest stop get no value.  Expects
    :func:`with_weekly_averages` columns.
    """
    no_week = ~F.col("_has_week_ago")
    no_two = F.col("_has_week_ago") & ~F.col("_has_two_weeks_ago")
    low = F.col("_has_week_ago") & F.col("_has_two_weeks_ago") & (F.col("prior_week_avg") < 1)
    stop = no_week | no_two | low
    last_stop = F.max(F.when(stop, F.col("file_date"))).over(by_area())
    change = round_2(F.try_divide(F.col("current_week_avg"), F.col("prior_week_avg")) - F.lit(1.0))
    value = (F.when(F.col("file_date") > F.col("_last_stop"), change)
             .when((F.col("file_date") == F.col("_last_stop")) & no_two, F.lit(1.0)))
    return (series.withColumn("_last_stop", last_stop)
            .withColumn("new_rate_change", value)
            .drop("_last_stop"))


def rate_change_rows(series: DataFrame, zero_before_gap: bool = True) -> DataFrame:
    """Rows with a week-over-week change: ``area_kind, geoid, file_date, new_rate_change``."""
    scored = with_rate_change(with_weekly_averages(with_increases(series), zero_before_gap))
    return (scored.filter(F.col("new_rate_change").isNotNull())
            .select(*AREA, "file_date", "new_rate_change"))


def with_newest_static(series: DataFrame, columns) -> DataFrame:
    """Add ``newest_<c>``: column ``c`` of the area's newest row."""
    w = by_area()
    return series.withColumns({f"newest_{c}": F.max_by(F.col(c), F.col("file_date")).over(w)
                               for c in columns})


def recent_increases(signed: DataFrame, position: int, size: int, n: int) -> DataFrame:
    """Each area's last ``min(n, size - 1)`` signed increases up to ``position``.

    ``signed`` holds the series with ``signed_increase``; ``size`` is the
    number of all report dates.  Elements run oldest first; NULL, negative or
    missing values are 0.  An area's list holds at most ``n`` values.
    """
    k = min(n, max(size - 1, 0))
    top = position + k - 1
    on_date = signed.filter(F.col("position") == position).select(
        *AREA, "file_date", "population")
    window = (signed.filter((F.col("position") >= position) & (F.col("position") <= top))
              .groupBy(*AREA)
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "position", F.greatest(F.coalesce("signed_increase", F.lit(0)), F.lit(0)))))
                   .alias("_by_pos")))
    positions = F.sequence(F.lit(top), F.lit(position), F.lit(-1)) if k > 0 else F.array().cast("array<int>")
    increases = F.transform(positions, lambda p: F.coalesce(F.element_at(F.col("_by_pos"), p),
                                                             F.lit(0)).cast("bigint"))
    joined = on_date.join(window, list(AREA), "left").withColumn("increases", increases)
    scale = F.col("population").cast("double") / F.lit(10000.0)
    return joined.select(
        *AREA, "file_date", "increases",
        F.array_max("increases").alias("max_increase"),
        F.when(F.col("population") > 0, F.transform("increases", lambda x: x.cast("double") / scale))
        .alias("increases_per_10k"))


def weekly_report(increases: DataFrame, newest) -> DataFrame:
    """New cases and deaths per area and week of seven days, the newest ending on ``newest``.

    ``increases`` is the gap-filled series with clamped increases.  The change compares the
    daily mean of new cases with the previous week's: 1.0 when the area's first row lies in
    that week, NULL when the area has no row in it or its mean is below 1.
    """
    week = F.floor(F.datediff(F.lit(newest), F.col("file_date")) / 7).cast("int")
    rows = increases.withColumn("_week", week).groupBy(*AREA, "_week").agg(
        F.max_by("area_name", "file_date").alias("area_name"), F.count(F.lit(1)).alias("days"),
        F.sum("increase").cast("bigint").alias("new_cases"), F.sum("deaths_increase").cast("bigint").alias("new_deaths"))
    older = Window.partitionBy(*AREA).orderBy(F.desc("_week"))
    mean = F.col("new_cases") / F.col("days")
    before = F.lag(mean).over(older)
    change = (F.when(F.coalesce(F.lag("_week").over(older) != F.col("_week") + 1, F.lit(True)), None)
              .when(F.row_number().over(older) == 2, F.lit(1.0))
              .when(before >= 1, round_2(mean / before - 1)))
    name = F.first("area_name").over(Window.partitionBy(*AREA).orderBy("_week"))
    return rows.select(*AREA, name.alias("area_name"), F.date_sub(F.lit(newest), F.col("_week") * 7).alias("week_end"),
                       "days", "new_cases", "new_deaths", change.alias("weekly_change"))
