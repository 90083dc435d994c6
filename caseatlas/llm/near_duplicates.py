"""Near-duplicate groups of documents by SetSketch registers, confirmed on full word sets.

Each document becomes its set of word shingles. A sketch of the set holds, for every
register, the smallest of exponentially distributed values that the members draw, as a
truncated logarithm. Equal sets are merged first; sketches that agree on a whole band of
registers become candidates, the likelihood of both sketches rules out pairs that cannot
reach the threshold, and the rest are compared on their full sets.

Large groups of near copies never become a table of pairs: every band bucket compares its
members with one leader, and what that leaves in different components is compared inside
tasks, in blocks of bounded size, which return only the links that join components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.components import connected_components
from caseatlas.llm.text_batches import shingle_hashes, slices, word_hashes
from caseatlas.session import stored

REGISTERS = 200
# Register values grow by one when the smallest drawn value shrinks by this factor.
BASE = 1.1
RATE = 20.0
# Chance that a pair exactly at the threshold shares no band.
MISSED = 1e-4
# A pair is ruled out when the threshold is exp(-12) times as likely as the best estimate.
LOG_LIKELIHOOD_GAP = 12.0
# Members of a large bucket are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1_000_000

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_width(percent: int) -> int:
    """The most registers a band may have so that pairs at the threshold share one."""
    t = percent / 100
    return max([1, *(r for r in range(1, 33) if (1 - t ** r) ** (REGISTERS // r) <= MISSED)])


def registers(members: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    draws = (members >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(draws), 1024):
        np.minimum(least, (draws[at:at + 1024, None] * _MULTIPLIERS).min(axis=0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets, null if empty) and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                words, first = word_hashes(texts)
                sizes, keys, drawn = [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    members = shingle_hashes(words[a:b], shingle_words)
                    sizes.append(len(members))
                    keys.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                    drawn.append(registers(members).tobytes() if len(members) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(drawn, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _log_likelihood(more: np.ndarray, less: np.ndarray, share: np.ndarray, jaccard: np.ndarray) -> np.ndarray:
    """Of ``jaccard``, when ``more`` and ``less`` registers of the first set are larger and
    smaller than the second's, and the first holds ``share`` of both sizes."""
    def probability(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    up, down = probability(share - (1 - share) * jaccard), probability(1 - share - share * jaccard)
    return (more * np.log(up) + less * np.log(down)
            + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1)))


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches leave it possible that the sets' similarity reaches the threshold."""
    t = percent / 100
    more, less, share = (a > b).sum(axis=1), (a < b).sum(axis=1), size_a / (size_a + size_b)
    at_threshold = _log_likelihood(more, less, share, np.full(len(a), t))
    best_below = np.max([_log_likelihood(more, less, share, np.full(len(a), j))
                         for j in np.arange(0, t, 0.02)], axis=0)
    return (best_below - at_threshold <= LOG_LIKELIHOOD_GAP) & (
        100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sketches do not rule out a link."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                        for k in (2, 3))
                size_a, size_b = (batch.column(k).to_numpy() for k in (4, 5))
                keep = may_reach(a, b, size_a, size_b, percent)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).filter(pa.array(keep)) for k in (0, 1)], ["a", "b"])

    one = sets.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("n_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("n_b"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b")
            .mapInArrow(judge, "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                words, first = word_hashes(pa.array([batch.column(2)[k].as_py(), batch.column(3)[k].as_py()], pa.string()))
                a, b = (shingle_hashes(words[first[i]:first[i + 1]], shingle_words) for i in (0, 1))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(mask) for k in (0, 1)], ["a", "b"])

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_within(shingle_words: int, percent: int):
    """Compares the members of one block pair of a bucket that are still in different components."""
    def compare(group: pa.Table) -> pa.Table:
        ids, side, component = (group.column(k).to_numpy() for k in ("doc_id", "side", "component_id"))
        component, across = component.copy(), len(np.unique(side)) > 1
        words, first = word_hashes(group.column("text").combine_chunks())
        sets = [shingle_hashes(words[a:b], shingle_words) for a, b in zip(first[:-1], first[1:])]
        sizes = np.array([len(s) for s in sets])
        at = np.concatenate([[0], np.cumsum(sizes)])
        distinct, member = np.unique(np.concatenate(sets), return_inverse=True)
        present, links = np.zeros(len(distinct), np.int32), []
        for i in range(len(ids) - 1):
            open_pairs = component[i + 1:] != component[i]
            if across:
                open_pairs &= side[i + 1:] != side[i]
            if not open_pairs.any():
                continue
            present[member[at[i]:at[i + 1]]] = 1
            shared = np.add.reduceat(present[member[at[i + 1]:]], at[i + 1:-1] - at[i + 1])
            present[member[at[i]:at[i + 1]]] = 0
            for j in np.flatnonzero(open_pairs & (100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared))) + i + 1:
                if component[i] != component[j]:
                    links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _buckets(sets: DataFrame, width: int) -> DataFrame:
    """One row (bucket, doc_id, n_shingles, leader, members) for every band of a sketch, in
    buckets with at least two sets; the leader is the bucket's smallest doc_id."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // width - 1)),
                        lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * width + 1, F.lit(width))))
    members = sets.select("doc_id", "n_shingles", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("leader"))
    return members.join(shared.filter("members > 1"), "bucket")


def _same_documents(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of rows that repeat a doc_id with other texts."""
    rows = rows.filter("doc_id is not null and set_key is not null").select(F.col("doc_id").alias("a"), "set_key")
    repeated = rows.groupBy("a").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).filter("least < most")
    return rows.join(repeated.select("a"), "a").join(
        sets.select("set_key", F.col("doc_id").alias("b")), "set_key").select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per row of ``documents`` (doc_id, text).

    Documents are linked when their sets of distinct shingles of ``shingle_words`` words
    share at least ``percent`` of their union; ``component_id`` is the smallest doc_id that
    links lead to. A text with fewer words is one shingle. A null or blank text has no
    shingles, links with nothing and is its own component. Rows that repeat a doc_id count
    as one document with the links of all of them; a null doc_id keeps a null component
    unless its text equals another's. Other columns are ignored.
    """
    rows = stored(sketches(documents, shingle_words), "sketches")
    # Rows with equal sets are one vertex, named by their smallest doc_id.
    sets = stored(rows.filter("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "distinct-sets")
    buckets = stored(_buckets(sets, band_width(percent)), "band-buckets")
    texts = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate-texts")

    led = buckets.filter("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = stored(_plausible(led, sets, percent), "likely-pairs")
    links = stored(_confirmed(likely, texts, shingle_words, percent).union(_same_documents(rows, sets)), "links")
    groups = connected_components(links)

    # A bucket of two is settled by its leader; in others, what the leader left apart is compared.
    labelled = buckets.filter("members > 2").join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    apart = labelled.groupBy("bucket").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.min("component_id").alias("least"),
        F.max("component_id").alias("most")).filter("least < most").select("bucket", "blocks")
    side = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    facing = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                         lambda other: F.struct(F.least("side", other), F.greatest("side", other)))
    compared = (labelled.select("bucket", "doc_id", "component_id").join(apart, "bucket").withColumn("side", side)
                .withColumn("facing", F.explode(facing)).join(texts, "doc_id")
                .groupBy("bucket", "facing").applyInArrow(_links_within(shingle_words, percent), "a long, b long"))
    groups = connected_components(links.union(stored(compared.distinct(), "links")))

    keyed = sets.select("set_key", F.col("doc_id").alias("first_id")).join(
        groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id"))
    return rows.join(keyed, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
