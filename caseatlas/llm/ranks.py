"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows that one task numbers at once, on average.
ROWS_PER_BIN = 10_000


def running_total(df: DataFrame, groups: list[str], order: list[Column], amount: Column, name: str,
                  bins: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the group, in an order by bins.

    ``bins`` cuts every group into parts of bounded size that follow each other; without it the
    first of ``order`` must be an evenly spread 64-bit hash, whose leading bits do. Windows run
    within bins, and each bin starts from the total of those before it, so a group that holds
    most rows is still spread over many tasks. Ties in ``order`` take any order. ``df`` is read
    twice; its columns may have any names, and one named ``name`` is replaced.
    """
    if bins is None:
        bins = F.shiftright(order[0], 64 - max(1, (df.count() // ROWS_PER_BIN).bit_length()))
    keys, ranks = [f"g{i}" for i in range(len(groups))], [f"o{i}" for i in range(len(order))]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns if c != name)).alias("row"), bins.alias("bin"), amount.alias("amount"),
                     *(F.col(f"`{c}`").alias(key) for c, key in zip(groups, keys)), *(c.alias(rank) for c, rank in zip(order, ranks)))
    totals = rows.groupBy(*keys, "bin").agg(F.sum("amount").alias("total"))
    before = totals.withColumn("before", F.coalesce(F.sum("total").over(
        Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    match = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*keys, "bin"]]
    joined = rows.alias("l").join(before.alias("r"), match).select("l.*", "r.before")
    earlier = Window.partitionBy(*keys, "bin").orderBy(*ranks).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("within", F.coalesce(F.sum("amount").over(earlier), F.lit(0))).select(
        "row.*", (F.col("before") + F.col("within")).alias(name))
