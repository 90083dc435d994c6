"""Exponential growth rate of every series in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def growth_rate(points: DataFrame, keys, t: str = "t", n: str = "n") -> DataFrame:
    """Square-root-weighted log-linear slope per group of ``keys``.

    Points with ``n <= 0`` are dropped.  With fewer than two left the rate is
    0.0, and groups that lose every point are kept.  Otherwise, with
    ``l = ln n``, ``w = sqrt n`` and unweighted means of ``t`` and ``l``, the
    rate is ``sum w(t - t̄)(l - l̄) / sum w(t - t̄)²``, NULL when that
    denominator is 0.  Means come from a window over the group and the sums
    from a grouped aggregate on the same partitioning, so the job shuffles
    once.
    """
    keys = list(keys)
    kept = F.col(n) > 0
    pts = points.select(
        *keys,
        F.when(kept, F.col(t).cast("double")).alias("_t"),
        F.when(kept, F.log(F.col(n).cast("double"))).alias("_l"),
        F.when(kept, F.sqrt(F.col(n).cast("double"))).alias("_w"))
    group = Window.partitionBy(*keys)
    centred = pts.select(*keys, "_w",
                         (F.col("_t") - F.avg("_t").over(group)).alias("_dt"),
                         (F.col("_l") - F.avg("_l").over(group)).alias("_dl"))
    sums = centred.groupBy(*keys).agg(
        F.count("_w").alias("points"),
        F.sum(F.col("_w") * F.col("_dt") * F.col("_dl")).alias("_num"),
        F.sum(F.col("_w") * F.col("_dt") * F.col("_dt")).alias("_den"))
    rate = (F.when(F.col("points") < 2, F.lit(0.0))
            .when(F.col("_den") != 0, F.try_divide(F.col("_num"), F.col("_den"))))
    return sums.select(*keys, F.col("points").cast("bigint").alias("points"), rate.alias("rate"))
