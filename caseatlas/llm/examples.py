"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sample_examples(labelled: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, label) rows with a label of 0 or 1; about ``most`` of them, chosen by a
    hash of the doc_id, when there are more."""
    usable = labelled.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                             F.col("label").cast("int")).filter("label in (0, 1)")
    count = usable.count()
    if count <= most:
        return usable
    return usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * most / count))
