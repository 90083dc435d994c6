"""Days on which an area reported held-back cases all at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Days before and after a date that show what is usual for it, and how many of them it takes.
NEARBY_DAYS = 7
LEAST_DATES = 7
# A backlog exceeds the usual by more than so many cases, times the usual, and times its spread.
LEAST_EXCESS, LEAST_RATIO, LEAST_SPREADS = 10, 2, 7.5


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def reporting_backlogs(daily: DataFrame) -> DataFrame:
    """Dates of ``daily`` (fips, area_name, file_date, cases) whose new cases stand out from the dates around.

    A total that only one report shows is no backlog: each is first replaced by the median of itself
    and its neighbours.  New cases are spread over the days since the report before.  The
    windows hold an area's few rows around a date.
    """
    order = Window.partitionBy("fips").orderBy("file_date")
    before, after = F.lag("cases").over(order), F.lead("cases").over(order)
    middle = F.greatest(F.least(before, "cases"), F.least(F.greatest(before, "cases"), after))
    settled = daily.filter("file_date is not null and cases is not null").withColumn(
        "settled", F.when(before.isNotNull() & after.isNotNull(), middle))
    days = F.datediff("file_date", F.lag("file_date").over(order))
    rates = settled.withColumn("days", days).withColumn("daily_cases", F.greatest(
        F.col("settled") - F.lag("settled").over(order), F.when(F.lag("settled").over(order).isNotNull(), 0)) / F.col("days"))
    rates = rates.filter("settled is not null and daily_cases is not null")
    around = Window.partitionBy("fips").orderBy(F.unix_date("file_date")).rangeBetween(-NEARBY_DAYS, NEARBY_DAYS)
    others = F.filter(F.collect_list(F.struct("file_date", "daily_cases")).over(around), lambda o: o["file_date"] != F.col("file_date"))
    judged = rates.withColumn("others", F.transform(others, lambda o: o["daily_cases"])).filter(F.size("others") >= LEAST_DATES)
    judged = judged.withColumn("expected", _median(F.col("others"))).withColumn(
        "spread", _median(F.transform("others", lambda rate: F.abs(rate - F.col("expected")))))
    over = F.col("daily_cases") - F.col("expected")
    return judged.filter((over > LEAST_EXCESS) & (over > LEAST_RATIO * F.col("expected")) & (over > LEAST_SPREADS * F.col("spread"))).select(
        "fips", "area_name", "file_date", "daily_cases", "expected", (over * F.col("days")).alias("excess"))
