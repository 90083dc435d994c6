"""Joins to a table of groups in which one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A group with more than this share of all rows is split; fewer than its inverse can be.
SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int, spread: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, one row per ``key`` with its number of rows in ``members``.

    A group with more than a thousandth of the ``total`` rows is cut into parts of about that
    size by ``spread``, an integer hash of a row, and its row of ``groups`` is repeated for every
    part. The list of such groups has fewer than a thousand rows, so it is broadcast. ``groups``
    should be stored; ``rows`` is read once. Rows with a null key match nothing.
    """
    parts = F.ceil(F.col("members") / F.lit(max(1.0, total * SHARE))).cast("int")
    hot = groups.select(F.col(key).alias("_key"), parts.alias("_parts")).filter("_parts > 1")
    dealt = rows.join(F.broadcast(hot), F.col(key) == F.col("_key"), "left").withColumn(
        "_part", F.coalesce(F.pmod(spread, F.col("_parts")), F.lit(0)).cast("int")).drop("_key", "_parts")
    repeated = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
