"""Limits that split a metric's values into equally filled classes, from summaries stored per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.operators.series import AREA

# The share of a date's values that one entry of its summary may stand for.
PRECISION = 0.005


def date_summaries(values: DataFrame, metrics: tuple[str, ...], precision: float = PRECISION) -> DataFrame:
    """(file_date, metric, value, weight): every date's values in order, each run of them by its largest.

    A run holds at most ``precision`` of the date's values, or one.  So the weights up to a value
    fall short of its true rank by less than that share, on one date as over any number of
    them.  NULL and 0 are no values, as they have no colour.
    """
    named = F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics)))
    rows = values.select("file_date", *AREA, named).filter("value is not null and value <> 0")
    day = Window.partitionBy("file_date", "metric")
    run = F.greatest(F.floor(F.count(F.lit(1)).over(day) * precision), F.lit(1))
    place = F.row_number().over(day.orderBy("value", *AREA)) - 1
    return rows.withColumn("run", F.floor(place / run)).groupBy("file_date", "metric", "run").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("weight")).drop("run")


def class_limits(summaries: DataFrame, metrics: tuple[str, ...], classes: int = 5, first_date=None, last_date=None) -> DataFrame:
    """The upper limit of each class but the last, per metric, over the dates from ``first_date`` to ``last_date``.

    A limit is a value of the metric, at most ``PRECISION`` of all values off.  The work grows with
    the number of dates, not of areas.
    """
    if classes < 2:
        raise ValueError("there must be at least two classes")
    if first_date is not None:
        summaries = summaries.filter(F.col("file_date") >= F.lit(str(first_date)).cast("date"))
    if last_date is not None:
        summaries = summaries.filter(F.col("file_date") <= F.lit(str(last_date)).cast("date"))
    merged = summaries.groupBy("metric", "value").agg(F.sum("weight").alias("weight"))
    metric = Window.partitionBy("metric")
    ranked = merged.withColumns({"rank": F.sum("weight").over(metric.orderBy("value")), "values": F.sum("weight").over(metric)})
    # A class ends at the first value whose rank reaches its share.
    limits = ranked.withColumn("class", F.explode(F.sequence(F.lit(1), F.lit(classes - 1)))).filter(
        (F.col("rank") * classes >= F.col("class") * F.col("values"))
        & ((F.col("rank") - F.col("weight")) * classes < F.col("class") * F.col("values")))
    spark = summaries.sparkSession
    wanted = spark.createDataFrame([(m, k) for m in metrics for k in range(1, classes)], "metric string, class int")
    return wanted.join(limits, ["metric", "class"], "left").select(
        "metric", "class", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"), F.col("value").alias("upper_limit"))
