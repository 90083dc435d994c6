"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The terms are words, and the first letters of longer words, that labelled examples show to
stand mostly in toxic texts. Examples become unit TF-IDF vectors over these terms and are
kept in blocks of similar vectors, each with its largest weight per term. A search visits
the blocks in order of the best cosine they could hold and stops when no further block can
reach the k-th neighbour, so its result equals a full scan's.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.examples import sample_examples
from caseatlas.llm.text_batches import shingle_hashes, slices, word_hashes
from caseatlas.session import stored

# Labelled documents to learn from, and terms kept of them.
EXAMPLES = 20_000
TERMS = 20_000
NEIGHBOURS = 25
STEM = 5
# Standard errors by which the toxic share of a term's texts must exceed one half. A share asks the
# same of a rare word whether there are many labels or few.
CERTAINTY = 1.96
BLOCK = 32
# Votes, at distance zero, that the examples without any term add.
PRIOR_VOTES = 0.5
_WORDS = re.compile(r"\w+")


def term_counts(text: str, terms: dict[str, int] | None = None) -> Counter:
    """How often each term is in a text: words, and stems marked by a hyphen. With ``terms``, only those."""
    words = _WORDS.findall(text.lower())
    stems = [w[:STEM] + "-" for w in words if len(w) > STEM]
    if terms is None:
        return Counter(words + stems)
    return Counter([w for w in words if w in terms] + [w for w in stems if w in terms])


def without_copies(examples: DataFrame) -> DataFrame:
    """One of the examples that share the smallest hash of their three-word runs.

    Copies and near copies would otherwise lend their random words the label's weight.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                words, first = word_hashes(texts)
                keys = [int(shingle_hashes(words[a:b], 3)[0] >> np.uint64(1)) if b > a else None for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([*(c.slice(start, len(texts)) for c in batch.columns), pa.array(keys, pa.int64())],
                                                 ["doc_id", "text", "label", "key"])

    keyed = examples.select("doc_id", "text", "label").mapInArrow(smallest, "doc_id long, text string, label int, key long")
    return keyed.groupBy("key").agg(F.min(F.struct("doc_id", "label", "text")).alias("one")).select("one.*")


def telling_terms(examples: DataFrame, most: int = TERMS) -> list[tuple[str, int]]:
    """(term, documents with it) for the terms whose texts are mostly toxic, the surest first.

    The lower end of Wilson's interval for a term's toxic share must exceed one half, and the share
    of all examples. A stem must also tell no less than the chosen words that begin with it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, marked = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found = set(term_counts(text.as_py()))
                every.update(found)
                if label:
                    marked.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every.keys(), pa.string()), pa.array(every.values(), pa.int64()),
                 pa.array([marked[t] for t in every], pa.int64())], ["term", "documents", "marked"])

    total = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("marked")).first()
    n, m = float(total["n"]), float(total["marked"])
    if not 0 < m < n:
        return []
    terms = examples.select("text", "label").mapInArrow(count, "term string, documents long, marked long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("marked").alias("marked"))
    d, part, z = F.col("documents"), F.col("marked") / F.col("documents"), CERTAINTY
    least = (part + z * z / (2 * d) - z * F.sqrt(part * (1 - part) / d + z * z / (4 * d * d))) / (1 + z * z / d)
    chosen = [tuple(r) for r in terms.filter((d >= 3) & (d < n)).withColumn("least", least).filter(F.col("least") > max(0.5, m / n))
              .orderBy(F.desc("least"), "term").limit(most).select("term", "documents", "marked").collect()]
    every, marked = Counter(), Counter()
    for term, documents, toxic in chosen:
        if len(term) > STEM and not term.endswith("-"):
            every[term[:STEM] + "-"] += documents
            marked[term[:STEM] + "-"] += toxic
    return [(term, documents) for term, documents, toxic in chosen if toxic * every[term] >= marked[term] * documents]


class Vectors:
    """Unit TF-IDF vectors over chosen terms."""

    def __init__(self, terms: list[tuple[str, int]], documents: int):
        self.terms = {t: k for k, (t, _) in enumerate(terms)}
        self.weights = [math.log((1 + documents) / (1 + n)) + 1 for _, n in terms]

    def __call__(self, text: str) -> tuple[list[int], list[float]]:
        counts = sorted((self.terms[t], n) for t, n in term_counts(text, self.terms).items())
        weights = [(1 + math.log(n)) * self.weights[t] for t, n in counts]
        length = math.sqrt(sum(w * w for w in weights))
        return [t for t, _ in counts], [w / length for w in weights]


class BlockMaxIndex:
    """Example vectors in blocks, with the largest weight of every term in each block."""

    def __init__(self, examples: list[tuple[int, int, list[int], list[float]]], terms: int):
        examples = sorted(examples, key=lambda x: (sorted(zip(x[3], x[2]), reverse=True)[0][1], x[2], x[0]))
        self.ids = np.array([x[0] for x in examples], np.int64)
        self.labels = np.array([x[1] for x in examples], np.int64)
        sizes = [len(x[2]) for x in examples]
        self.rows = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.columns = np.array([t for x in examples for t in x[2]], np.int64)
        self.values = np.array([w for x in examples for w in x[3]])
        self.blocks = -(-len(examples) // BLOCK)
        block = np.repeat(np.arange(len(examples)) // BLOCK, sizes)
        keys, place = np.unique(self.columns * max(1, self.blocks) + block, return_inverse=True)
        self.most = np.zeros(len(keys))
        np.maximum.at(self.most, place, self.values)
        self.listed = keys % max(1, self.blocks)
        self.lists = np.searchsorted(keys // max(1, self.blocks), np.arange(terms + 1))
        self.query = np.zeros(terms)

    def nearest(self, terms: list[int], weights: list[float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples that share a term, ties to the smaller place."""
        bound = np.zeros(self.blocks)
        for t, w in zip(terms, weights):
            part = slice(self.lists[t], self.lists[t + 1])
            bound[self.listed[part]] += w * self.most[part]
        self.query[terms] = weights
        found, best = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < best[-1] - 1e-9:
                break
            a, b = block * BLOCK, min((block + 1) * BLOCK, len(self.ids))
            part = slice(self.rows[a], self.rows[b])
            scores = np.add.reduceat(self.query[self.columns[part]] * self.values[part], self.rows[a:b] - self.rows[a]).round(12)
            found, best = np.append(found, np.arange(a, b)), np.append(best, scores)
            top = np.lexsort((found, -best))[:k]
            found, best = found[top], best[top]
        self.query[terms] = 0
        return found[best > 0], best[best > 0]


def score_toxicity(documents: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """(doc_id, score, nearest) for every row of ``documents`` (doc_id, text), over its whole text.

    ``labelled`` holds doc_id, text and label (1: toxic); about ``examples`` of its rows are
    learned from, copies once. The score is the share of toxic votes among the nearest examples, a vote
    counting less the farther it is, with a small vote for the share of toxic examples that hold no
    term. A text without terms, and so an empty or null one, gets that share alone. ``nearest``
    lists the doc_ids of up to three closest examples as evidence. Without usable labels
    every score is 0.
    """
    sample = stored(without_copies(sample_examples(labelled, examples)), "toxicity-examples")
    terms, size = telling_terms(sample), sample.count()
    vectors = Vectors(terms, size)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vectors(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([t for t, _ in found], pa.list_(pa.int64())),
                 pa.array([w for _, w in found], pa.list_(pa.float64()))], ["doc_id", "label", "terms", "weights"])

    rows = sample.select("doc_id", "text", "label").mapInArrow(
        vectorise, "doc_id long, label int, terms array<long>, weights array<double>").collect()
    index = BlockMaxIndex([(r[0] or 0, r[1], r[2], r[3]) for r in rows if r[2]], len(terms))
    plain = [r[1] for r in rows if not r[2]]
    share = (sum(plain) + 0.01) / (len(plain) + 1) if rows else 0.0
    shared = documents.sparkSession.sparkContext.broadcast((vectors, index))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, index = shared.value
        for batch in batches:
            scores, nearest = [], []
            for text in batch.column(1):
                found, weights = vectors(text.as_py() or "")
                places, cosines = index.nearest(found, weights) if found else (np.empty(0, np.int64), np.empty(0))
                votes = 1 / (1.05 - np.minimum(cosines, 1)) / 20
                scores.append(float((votes @ index.labels[places] + PRIOR_VOTES * share) / (votes.sum() + PRIOR_VOTES)))
                nearest.append(index.ids[places[:3]].tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(nearest, pa.list_(pa.int64()))], ["doc_id", "score", "nearest"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, nearest array<long>")
