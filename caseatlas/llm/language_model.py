"""Interpolated modified Kneser-Ney n-gram model, counted in Spark and memory-mapped for scoring.

Words get numbers first, frequent ones small numbers. Tasks then count the runs of ``order`` words of their texts in
blocks, and blocks are shuffled by ranges of the runs' hash. Each range is merged, stored as
sorted hashes with their counts in the shared checkpoint folder, and sends on what the next
shorter runs need: how many words precede them, and what follows them. Workers map the
arrays and look runs up by binary search, so the model never has to fit into a worker's
memory or pass the driver, which sees file names and a few totals per range.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.shared_arrays import read_array, write_array
from caseatlas.llm.text_batches import mix, slices, word_hashes
from caseatlas.session import fresh_folder, remove_at_exit

# Tokens a task counts before it hands a block on, and text bytes behind one range of the model.
BLOCK_TOKENS = 2_000_000
RANGE_BYTES = 8 << 20

_START, _END = np.uint64(0x53), np.uint64(0x45)
_BLOCKS = "part int, kind string, keys binary, counts binary"
# The kind of a row that names stored arrays; other kinds are the number type of their counts.
_STORED = "stored"


@dataclass(frozen=True)
class Level:
    """Runs of one length: their arrays per range, discounts, and totals over all runs."""
    files: tuple[tuple[str, ...], ...]
    discounts: tuple[float, ...]
    total: int
    discounted: float


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the totals that scoring needs."""
    folder: str
    bits: int
    words: tuple[tuple[str, ...], ...]  # per range: hashes, counts, numbers
    levels: tuple[Level, ...] = ()  # single words first
    tokens: int = 0
    distinct: int = 0


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and one end token, and where each text starts."""
    words, first = word_hashes(texts)
    starts = first + np.arange(len(first))
    tokens = np.empty(starts[-1], np.uint64)
    ends = np.zeros(len(tokens), bool)
    ends[starts[1:] - 1] = True
    tokens[ends] = _END
    tokens[~ends] = words
    return tokens, starts


def _part(values: np.ndarray, bits: int) -> np.ndarray:
    return (values >> np.uint64(64 - bits)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct word hashes and their counts, one row per range; texts count their start too.

    Blocks are added up until they hold ``BLOCK_TOKENS`` distinct words, so that a task sends few words twice."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for block in _gathered(batches, lambda texts: np.append(tokenize(texts)[0], np.full(len(texts), _START))):
        more, times = np.unique(block, return_counts=True)
        keys, counts = _added(np.append(keys, more), np.append(counts, times))
        if len(keys) >= BLOCK_TOKENS:
            yield _word_rows(keys, counts, bits)
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield _word_rows(keys, counts, bits)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _word_rows(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row per range: the steps between its hashes, bytes of equal weight together, and the counts, both compressed."""
    cut = np.searchsorted(_part(keys, bits), np.arange((1 << bits) + 1))
    few = counts.astype(np.min_scalar_type(counts.max()))
    steps = lambda own: np.diff(own, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return _rows((part, few.dtype.str[1:], *(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (steps(keys[a:b]), few[a:b])))
                 for part, (a, b) in enumerate(zip(cut, cut[1:])) if a < b)


def _gathered(batches: Iterator[pa.RecordBatch], count) -> Iterator[np.ndarray]:
    """What ``count`` makes of the texts, in blocks of about ``BLOCK_TOKENS`` along the last axis."""
    held, size = [], 0
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            held.append(count(texts))
            size += held[-1].shape[-1]
            if size >= BLOCK_TOKENS:
                yield np.concatenate(held, axis=-1)
                held, size = [], 0
    if held:
        yield np.concatenate(held, axis=-1)


def _rows(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                                      ["part", "kind", "keys", "counts"])


def _merge_words(folder: str):
    """Sums the words of one range, writes them sorted, and returns names and totals."""
    def merge(group: pa.Table) -> pa.Table:
        plain = lambda x, kind: np.frombuffer(pa.input_stream(x.as_buffer(), compression="zstd").read(), kind)
        steps = [np.ascontiguousarray(plain(x, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0] for x in group["keys"]]
        keys, counts = _added(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in steps]), np.concatenate(
            [plain(x, kind).astype(np.int64) for kind, x in zip(group["kind"].to_pylist(), group["counts"])]))
        places = np.empty(len(keys), np.uint32)
        places[np.argsort(-counts, kind="stable")] = np.arange(len(keys))
        files = [write_array(folder, x) for x in (keys, counts.astype(np.min_scalar_type(counts.max())), places)]
        return pa.table({"part": group["part"].slice(0, 1), "files": [files], "size": [len(keys)], "total": [int(counts.sum())]})

    return merge


def discounts(times: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many keys
    have counts 1 to 4. A count that no key has takes its ratio as zero."""
    n1, n2, n3, n4 = (float(x) for x in times)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    ratio = lambda a, b: a / b if b else 0.0
    return (0.0, *(min(max(k - (k + 1) * y * ratio(a, b), 0.0), k)
                   for k, a, b in ((1.0, n2, n1), (2.0, n3, n2), (3.0, n4, n3))))


def _word_ids(model: NgramModel, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct token its number (-1: unknown) and count, and each token's place among them.

    A word's number is made of its place by frequency within its range, and of the range."""
    distinct, place = np.unique(tokens, return_inverse=True)
    ids, counts = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64)
    cut = np.searchsorted(_part(distinct, model.bits), np.arange((1 << model.bits) + 1))
    for part in np.flatnonzero(np.diff(cut)):
        if model.words[part]:
            own, (known, totals, places) = slice(cut[part], cut[part + 1]), (read_array(model.folder, x) for x in model.words[part])
            at = np.minimum(np.searchsorted(known, distinct[own]), len(known) - 1)
            found = known[at] == distinct[own]
            ids[own] = np.where(found, places[at].astype(np.int64) << model.bits | part, -1)
            counts[own] = np.where(found, totals[at], 0)
    return ids, counts, place


def _runs(model: NgramModel, tokens: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The run of ``order`` word numbers that ends at each token, a column each, and the tokens' counts.

    Runs that reach over a text's beginning are filled up with start marks."""
    ids, counts, place = _word_ids(model, np.append(tokens, _START))
    ids = ids.astype(np.uint32)[place]
    inside = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    return np.stack([np.where(inside >= k, np.roll(ids[:-1], k), ids[-1]) for k in range(order - 1, -1, -1)]), counts[place[:-1]]


def _hashes(columns: np.ndarray) -> np.ndarray:
    total = np.zeros(columns.shape[1], np.uint64)
    for row in columns:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64) + np.uint64(1))
    return total


def _keys(runs: np.ndarray, bits: int) -> np.ndarray:
    """A hash for each run, whose first ``bits`` are its range.

    Runs of three and more words that differ in the last one alone share a range. It then sees all
    that follows the words before, and hands that on as one row."""
    keys = _hashes(runs)
    if len(runs) > 2:
        keys = _part(_hashes(runs[:-1]), bits).astype(np.uint64) << np.uint64(64 - bits) | keys >> np.uint64(bits)
    return keys


def _summed(runs: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes in order, runs and summed counts of all distinct runs."""
    keys = _keys(runs, bits)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], runs[:, order[first]], np.stack([np.add.reduceat(row[order], first, dtype=np.int64) for row in counts])


def _blocks(keys: np.ndarray, runs: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[tuple]:
    """One row per range, compressed; bytes of equal weight lie together, which suits small numbers."""
    cut = np.searchsorted(_part(keys, bits), np.arange((1 << bits) + 1))
    for part in np.flatnonzero(np.diff(cut)):
        own = slice(cut[part], cut[part + 1])
        own = np.arange(own.start, own.stop)[np.argsort(runs[0, own].astype(np.uint64) << np.uint64(32) | runs[:2][-1, own])]
        few = counts[:, own]
        few = few.astype(np.min_scalar_type(few.max()))
        planes = np.ascontiguousarray(runs[:, own]).view(np.uint8).reshape(len(runs), -1, 4).transpose(0, 2, 1)
        yield int(part), few.dtype.str[1:], *(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (planes, few))


def _unpacked(group: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs and counts of all blocks of a range."""
    runs, counts = [], []
    for kind, keys, few in zip(group["kind"].to_pylist(), group["keys"], group["counts"]):
        keys, few = (pa.input_stream(x.as_buffer(), compression="zstd").read() for x in (keys, few))
        planes = np.frombuffer(keys, np.uint8).reshape(order, 4, -1).transpose(0, 2, 1)
        runs.append(np.ascontiguousarray(planes).view(np.uint32)[..., 0])
        counts.append(np.frombuffer(few, kind).reshape(-1, runs[-1].shape[1]))
    return np.concatenate(runs, axis=1), np.concatenate(counts, axis=1)


def _write_level(folder: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[str]:
    """Store sorted hashes of one range with their counts.

    The hashes' first bits are the range and a bucket of about 16; the next 32 are kept. Counts
    are kept as places in the list of their distinct combinations."""
    deep = max(1, len(keys).bit_length() - 4)
    bucket = (keys << np.uint64(bits)) >> np.uint64(64 - deep)
    _, chosen, place = np.unique(_hashes(counts), return_index=True, return_inverse=True)
    return [write_array(folder, x) for x in (
        np.searchsorted(bucket, np.arange((1 << deep) + 1, dtype=np.uint64)).astype(np.uint32),
        ((keys << np.uint64(bits + deep)) >> np.uint64(32)).astype(np.uint32),
        place.astype(np.min_scalar_type(len(chosen))), counts[:, chosen].ravel())]


def _look_up(model: NgramModel, level: Level, keys: np.ndarray) -> np.ndarray:
    """The counts stored for each hash, a column each; zeros for unknown ones."""
    out = np.zeros((5, len(keys)), np.int64)
    order = np.argsort(keys)
    cut = np.searchsorted(_part(keys[order], model.bits), np.arange((1 << model.bits) + 1))
    for part in np.flatnonzero(np.diff(cut)):
        if not level.files[part]:
            continue
        buckets, hashes, places, counts = (read_array(model.folder, x) for x in level.files[part])
        own, deep = order[cut[part]:cut[part + 1]], len(buckets).bit_length() - 1
        bucket = ((keys[own] << np.uint64(model.bits)) >> np.uint64(64 - deep)).astype(np.int64)
        want = ((keys[own] << np.uint64(model.bits + deep)) >> np.uint64(32)).astype(np.uint32)
        low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
        high, last = end, len(hashes) - 1
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) // 2
            less = (low < high) & (hashes[np.minimum(middle, last)] < want)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, last)
        known = (low < end) & (hashes[at] == want)
        counts = counts.reshape(-1, len(counts) // (5 if level is not model.levels[-1] else 1))
        out[:len(counts), own[known]] = counts[:, places[at[known]]]
    return out


def _merge_runs(folder: str, order: int, bits: int):
    """Stores the runs of one range, and returns the names with blocks for the runs one word shorter.

    Counts of a shorter run: the distinct words before it; then, of what follows it, the sum of
    counts and how many runs have a count of 1, of 2 and of 3 or more."""
    def merge(group: pa.Table) -> pa.Table:
        named = np.array([x == _STORED for x in group["kind"].to_pylist()])
        rows = [tuple(r.values()) for r in group.filter(pa.array(named)).to_pylist()]
        if not named.all():
            part = group["part"][0].as_py()
            keys, runs, counts = _summed(*_unpacked(group.filter(pa.array(~named)), order), bits)
            seen = counts[0]
            times = np.bincount(np.minimum(seen, 5), minlength=6)[1:].tolist()
            about = {"order": order, "part": part, "times": times, "total": int(seen.sum()), "files": _write_level(folder, keys, counts, bits)}
            rows.append((part, _STORED, json.dumps(about).encode(), b""))
            if order > 1:
                runs, seen = runs[:, seen > 0], seen[seen > 0]
                size = len(seen)
                shorter = np.zeros((5, 2 * size), np.min_scalar_type(seen.max(initial=0)))
                shorter[0, :size] = 1
                shorter[1:, size:] = seen, seen == 1, seen == 2, seen > 2
                if size:
                    rows += _blocks(*_summed(np.concatenate([runs[1:], runs[:-1]], axis=1), shorter, bits), bits)
        return pa.Table.from_batches([_rows(rows)])

    return merge


def train(documents: DataFrame, order: int = 3) -> NgramModel:
    """Count a model of runs of up to ``order`` words from the ``text`` column of ``documents`` (null: an empty text)."""
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "language-model")
    texts = documents.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(size / RANGE_BYTES))) if size else 0)

    found = {r["part"]: r for r in texts.mapInArrow(lambda batches: _count_words(batches, bits), _BLOCKS).groupBy("part").applyInArrow(
        _merge_words(folder), "part int, files array<string>, size long, total long").collect()}
    if max((r["size"] for r in found.values()), default=0) << bits >= 1 << 32:
        raise ValueError("more distinct words than 32-bit numbers")
    words = tuple(tuple(found[p]["files"]) if p in found else () for p in range(1 << bits))
    model = NgramModel(folder, bits, words)
    if not found:
        return model
    remove_at_exit(spark, folder)
    starts = int(_word_ids(model, np.array([_START]))[1][0])

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _gathered(batches, lambda part: _runs(model, *tokenize(part), order)[0]):
            yield _rows(_blocks(*_summed(runs, np.ones((1, runs.shape[1]), np.uint8), bits), bits))

    blocks = texts.mapInArrow(count_runs, _BLOCKS)
    for length in range(order, 0, -1):
        blocks = blocks.groupBy("part").applyInArrow(_merge_runs(folder, length, bits), _BLOCKS)
    ranges = [json.loads(bytes(r["keys"])) for r in blocks.collect()]
    levels = []
    for length in range(1, order + 1):
        own = {r["part"]: r for r in ranges if r["order"] == length}
        times = np.sum([r["times"] for r in own.values()], axis=0)
        off = discounts(times[:4])
        levels.append(Level(tuple(tuple(own[p]["files"]) if p in own else () for p in range(1 << bits)), off,
                            sum(r["total"] for r in own.values()), float(np.dot(off[1:], [times[0], times[1], times[2:].sum()]))))
    return NgramModel(folder, bits, words, tuple(levels), sum(r["total"] for r in found.values()) - starts,
                      sum(r["size"] for r in found.values()) - 1)


def log_probabilities(model: NgramModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its log10 probability and its count in training, and where each text starts."""
    tokens, starts = tokenize(texts)
    if not model.distinct:
        return np.zeros(len(tokens)), np.zeros(len(tokens), np.int64), starts
    runs, counts = _runs(model, tokens, starts, len(model.levels) + 1)
    chance, before = np.full(len(tokens), 1 / (model.distinct + 1)), None
    for length, level in enumerate(model.levels, 1):
        found, off = _look_up(model, level, _keys(runs[-length:], model.bits)), np.array(level.discounts)
        direct = found[0] - off[np.minimum(found[0], 3)]
        if before is None:
            chance = (direct + level.discounted * chance) / level.total
        else:
            chance = np.where(before[1] > 0, (direct + off[1:] @ before[2:] * chance) / np.maximum(before[1], 1), chance)
        # What precedes a token is the run that ends one token earlier, or start marks alone.
        before = np.roll(found, 1, axis=1)
        before[:, starts[:-1]] = _look_up(model, level, _keys(runs[:1, :1].repeat(length, axis=0), model.bits))
    return np.log10(chance), counts, starts


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (an
    add-0.1 unigram estimate) and score, both log10 probabilities of the text, and the
    model's perplexity per token. A null or blank text is its end token alone. Repeated
    rows are scored each; a model without training texts gives every text the score 0.
    """
    scale = model.tokens + 0.1 * (model.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                chance, counts, starts = log_probabilities(model, texts)
                size, at = np.diff(starts), starts[:-1]
                total = np.add.reduceat(chance, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(size), pa.array(np.add.reduceat(counts > 0, at, dtype=np.int64)),
                     pa.array(np.full(len(texts), model.tokens)), pa.array(np.add.reduceat(np.log10((counts + 0.1) / scale), at)),
                     pa.array(total), pa.array(10 ** np.minimum(-total / size, 300))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
