"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseatlas.session import stored


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every document in ``links`` (a, b), by its smallest member.

    Edges are redirected to the smallest neighbour, alternately among larger and smaller
    neighbours, until every member points at the smallest of its component. Neighbours are
    reduced to a minimum before the shuffle, so a document with very many links is no
    hot spot; links never gather in one task or on the driver.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _smallest(large)
        small = (large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(small, "edges")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())
