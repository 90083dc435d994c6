"""Rank documents for queries by weighted terms, exactly, over blocks of similar documents.

Documents are dealt into parts of bounded size. Within a part, every term's posting list is cut
into blocks of documents that resemble each other, and each block keeps, for every term that may
still count, the highest value among its documents. A query walks the lists of its terms from the
rarest on and leaves out a block only if those highest values cannot reach the score of its
k-th document so far. The best of all parts are then ranked together.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.llm.shared_arrays import read_array, write_array
from caseatlas.llm.text_batches import placed_words, slices, text_bytes
from caseatlas.session import fresh_folder, remove_at_exit, stored

# Postings of one part of the documents, and terms of one group of queries.
POSTINGS = 2_000_000
QUERY_TERMS = 50_000
# Distinct query terms that are looked up in one pass over the documents.
TERMS_AT_ONCE = 1 << 24
# Documents that a block holds on average, and the numbers that stand for a document in clustering.
BLOCK = 64
TRAITS = 16

# Bytes that separate terms become spaces, so that terms are words.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and for each text the position of its first one (one more at the end)."""
    data, offsets = text_bytes(texts)
    return placed_words(_SPACED[data], offsets)[:2]


def query_terms(queries: DataFrame) -> np.ndarray:
    """The hashes of all distinct terms in ``queries`` (text), in order."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                yield pa.record_batch({"term": pa.array(np.unique(_terms(texts)[0]).view(np.int64))})

    found = queries.select("text").mapInArrow(find, "term long").distinct().toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def count_terms(texts: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """(id, length, terms, counts) of rows (id, text): how often the text holds each term of a vocabulary.

    ``length`` counts all terms. The vocabulary is a sorted array in ``folder`` that tasks map into
    memory; ``terms`` holds places in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = read_array(folder, vocabulary)
        for batch in batches:
            for row, part in slices(batch.column(1)):
                hashes, first = _terms(part)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                text = np.repeat(np.arange(len(part)), np.diff(first))
                pairs, counts = np.unique(text[hit] * len(known) + place[hit], return_counts=True)
                at = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known))
                lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))
                yield pa.record_batch([batch.column(0).slice(row, len(part)), pa.array(np.diff(first), pa.int64()),
                                       lists(pairs % max(1, len(known)), pa.int32()), lists(counts, pa.int64())],
                                      ["id", "length", "terms", "counts"])

    return texts.select("id", "text").mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


def _entries(start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all entries of ``rows`` in a table whose rows begin at ``start``, and each one's row number."""
    sizes = start[rows + 1] - start[rows]
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(start[rows] - first, sizes), np.repeat(np.arange(len(rows)), sizes)


class Postings:
    """Documents with the values of their terms, and per term the documents that hold it.

    ``start`` gives the first entry of every document in ``terms`` and ``values``. Documents must be
    in the order in which equal scores rank.
    """

    def __init__(self, start: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.start, self.terms, self.values = start, terms, values
        self.size = len(start) - 1
        holder = np.repeat(np.arange(self.size), np.diff(start))
        by_term = np.argsort(terms, kind="stable")
        self.vocabulary, self.first, self.lengths = np.unique(terms[by_term], return_index=True, return_counts=True)
        self.holders = holder[by_term]
        # Random signs per term: documents that share valuable terms get similar traits.
        signs = np.random.default_rng(1).integers(0, 2, (len(self.vocabulary), TRAITS)) * 2.0 - 1
        place = np.searchsorted(self.vocabulary, terms)
        self.traits = np.stack([np.bincount(holder, values * signs[place, i], self.size) for i in range(TRAITS)], axis=1)
        self.traits /= np.linalg.norm(self.traits, axis=1, keepdims=True) + 1e-9

    def documents(self, place: int) -> np.ndarray:
        """The documents that hold the ``place``-th term of the vocabulary."""
        return self.holders[self.first[place]:self.first[place] + self.lengths[place]]

    def blocks(self, documents: np.ndarray) -> np.ndarray:
        """A block number for every document: that of the most similar of evenly picked ones."""
        picked = documents[::BLOCK]
        return np.argmax(self.traits[documents] @ self.traits[picked].T, axis=1)

    def summaries(self, documents: np.ndarray, blocks: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The highest value of each of ``terms`` (in order) in every block; 0 where no document has it."""
        entries, row = _entries(self.start, documents)
        column = np.minimum(np.searchsorted(terms, self.terms[entries]), len(terms) - 1)
        hit = terms[column] == self.terms[entries]
        highest = np.zeros((blocks.max() + 1, len(terms)), np.int64)
        np.maximum.at(highest, (blocks[row[hit]], column[hit]), self.values[entries[hit]])
        return highest

    def scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of ``documents`` for the query of ``terms`` (in order) with ``weights``."""
        entries, row = _entries(self.start, documents)
        column = np.minimum(np.searchsorted(terms, self.terms[entries]), len(terms) - 1)
        worth = np.where(terms[column] == self.terms[entries], weights[column] * self.values[entries], 0)
        ends = np.cumsum(np.concatenate([[0], worth]))
        return np.diff(ends[np.searchsorted(row, np.arange(len(documents) + 1))])


class Ranking:
    """The best documents of one query so far; equal scores rank by document number."""

    def __init__(self, postings: Postings, terms: np.ndarray, weights: np.ndarray, k: int):
        self.postings, self.terms, self.weights, self.k = postings, terms, weights, k
        self.open = np.isin(terms, postings.vocabulary)
        self.seen = np.zeros(postings.size, bool)
        self.best, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, documents: np.ndarray) -> None:
        fresh = documents[~self.seen[documents]]
        self.seen[fresh] = True
        best = np.append(self.best, fresh)
        scores = np.append(self.scores, self.postings.scores(fresh, self.terms, self.weights))
        top = np.lexsort((best, -scores))[:self.k]
        self.best, self.scores = best[top], scores[top]

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


def best_documents(postings: Postings, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[Ranking]:
    """The ``k`` best documents of every query (terms in order, weights) with a score above 0.

    Lists are taken by rising length. A document outside the lists taken holds none of their terms,
    so a block is judged by the query's other terms alone.
    """
    rankings = [Ranking(postings, terms, weights, k) for terms, weights in queries]
    asking: dict[int, list[Ranking]] = {}
    for ranking in rankings:
        for term in ranking.terms[ranking.open]:
            asking.setdefault(int(term), []).append(ranking)
    for place in np.argsort(postings.lengths, kind="stable"):
        term = int(postings.vocabulary[place])
        waiting = asking.get(term)
        if not waiting:
            continue
        documents = postings.documents(place)
        blocks = postings.blocks(documents)
        left = np.unique(np.concatenate([ranking.terms[ranking.open] for ranking in waiting]))
        highest = postings.summaries(documents, blocks, left)
        for ranking in waiting:
            bound = highest[:, np.searchsorted(left, ranking.terms[ranking.open])] @ ranking.weights[ranking.open]
            ranking.add(documents[(bound >= ranking.least)[blocks]])
            ranking.open &= ranking.terms != term
    return rankings


def _search(size: int, total: int, k: int):
    """Search one part of ``size`` documents with ``total`` terms in all; see :func:`rank_documents` for the score."""
    def columns(table: pa.Table, *names: str) -> tuple[np.ndarray, ...]:
        lists = table[names[0]].combine_chunks()
        start = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        return start, *(table[name].combine_chunks().flatten().to_numpy() for name in names)

    def search(key: tuple, documents: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "doc_id": [], "score": []}
        if documents.num_rows and queries.num_rows:
            documents = documents.sort_by("id")
            start, terms, counts = columns(documents, "terms", "counts")
            lengths = 10 + 90 * documents["length"].to_numpy() * size // total
            values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(lengths, np.diff(start)))
            first, asked, weights = columns(queries, "terms", "weights")
            wanted = [(asked[a:b], weights[a:b]) for a, b in zip(first, first[1:])]
            ids = documents["id"].to_numpy()
            for query, ranking in zip(queries["query_id"].to_pylist(), best_documents(Postings(start, terms, values), wanted, k)):
                found = ranking.scores > 0
                out["query_id"].append(np.full(found.sum(), query))
                out["doc_id"].append(ids[ranking.best[found]])
                out["score"].append(ranking.scores[found])
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    return search


def _rank_batch(documents: DataFrame, queries: DataFrame, vocabulary: np.ndarray, k: int) -> DataFrame:
    spark = documents.sparkSession
    folder = fresh_folder(spark, "query-terms")
    name = write_array(folder, vocabulary)
    remove_at_exit(spark, folder)
    counted = stored(count_terms(documents, folder, name), "document-terms")
    size, total, postings = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0)),
                                        F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    weight = F.floor(1000 * F.log((2 * size + 2) / (2 * F.col("held") + 1).cast("double")))
    asked = count_terms(queries, folder, name).select(F.col("id").alias("query_id"), F.explode("terms").alias("term")).distinct()
    weighted = stored(asked.join(held, "term").select("query_id", F.struct("term", weight.alias("weight")).alias("t")).groupBy(
        "query_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "weighted-queries")
    across = postings // POSTINGS + 1
    down = (weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    part = lambda of, n: F.pmod(F.xxhash64(*of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = counted.filter("id is not null and size(terms) > 0").withColumn("a", part(("id", "length"), across)).withColumn("b", every(down))
    right = weighted.withColumn("b", part(("query_id",), down)).withColumn("a", every(across))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        _search(size, max(1, total), k), "query_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score) of the ``k`` best documents (doc_id, text) for each query (query_id, text).

    With N documents that hold a term, L terms in all, df documents that hold a given one, tf
    times in a document of n terms, each of the query's terms counts once, and adds

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8 (10 + 90nN div L)))

    to the document's score. Only scores above 0 are returned, equal ones by doc_id. Null texts have
    no terms. Queries that share an id are one; documents that share one stay apart. Rows without
    an id are never returned, yet such documents count for N, L and df. Very many queries are
    taken in turns of a bounded number of terms, with one pass over the documents each.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    queries = queries.filter("query_id is not null").select(F.col("query_id").cast("long").alias("id"), "text")
    # A term needs a character and, but for the last, a separator.
    turns = (queries.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // (2 * TERMS_AT_ONCE) + 1
    batches = [queries.filter(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn) for turn in range(turns)]
    found = reduce(DataFrame.union, (_rank_batch(documents, batch, query_terms(batch), k) for batch in batches))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
