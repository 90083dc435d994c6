"""Exact top-k inner products by the threshold algorithm over sorted per-dimension lists.

Candidates and queries are cut into blocks of bounded size. For each pair of blocks a task
sorts the candidates along every dimension and walks the lists from the end that favours
the query. It stops when even a vector with the best values left in every list could
not reach the query's k-th score, or when the lists have led to every candidate. The k best of
all blocks are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

CANDIDATES = 8192
QUERIES = 1024
# List entries read before the first check; every further step reads as many as all before it.
FIRST_DEPTH = 8


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, ties to the smaller id."""
    if len(ids) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def threshold_top_k(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, own: int,
                    k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k candidates that score highest, ties to the smaller id.

    ``order`` holds, per dimension, the candidates by rising value; the one with id ``own`` is
    left out.
    """
    up, down, size = np.flatnonzero(query > 0), np.flatnonzero(query < 0), len(ids)
    seen = ids == own
    best, scores = np.empty(0, np.int64), np.empty(0)
    read, depth = 0, min(FIRST_DEPTH, size)
    while read < size and not seen.all():
        fresh = np.zeros(size, bool)
        fresh[order[up, size - depth:size - read]] = True
        fresh[order[down, read:depth]] = True
        if not len(up) + len(down):
            # A query of zeros has no lists to walk, and every candidate scores 0.
            fresh[:] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        best, scores = _first(np.append(best, ids[fresh]), np.append(scores, vectors[fresh] @ query), k)
        limit = query[up] @ vectors[order[up, size - depth], up] + query[down] @ vectors[order[down, depth - 1], down]
        if len(best) == k and scores[-1] > limit:
            break
        read, depth = depth, min(2 * depth, size)
    return best, scores


def _search(k: int):
    def search(key: tuple, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if candidates.num_rows and queries.num_rows:
            ids, vectors = _matrix(candidates)
            asked, wanted = _matrix(queries)
            order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
            for q, query in zip(asked, wanted):
                best, scores = threshold_top_k(query, ids, vectors, order, q, k)
                out["query_id"].append(np.full(len(best), q))
                out["vec_id"].append(best)
                out["score"].append(scores.astype(np.int64))
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    return search


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return ids[order], values.reshape(len(ids), -1)[order]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best candidates other than itself.

    Both inputs hold vec_id and ``vector``, an array of whole numbers; products are exact while they
    stay below 2^53. Rows without an id, without a vector or with a null in it take no part; neither do vectors
    of another length than the query's. Ties go to the smaller vec_id, repeated rows count
    once, and queries without any candidate return nothing.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).filter(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)").dropDuplicates(
        ["vec_id", "vector"]).withColumn("length", F.size("vector"))
    candidates, queries = usable(candidates), usable(queries)
    across, down = (-(-df.count() // most) or 1 for df, most in ((candidates, CANDIDATES), (queries, QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.withColumn("a", block(across)).withColumn("b", every(down))
    right = queries.withColumn("b", block(down)).withColumn("a", every(across))
    best = left.groupBy("length", "a", "b").cogroup(right.groupBy("length", "a", "b")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
