"""Find benchmark passages in documents by q-gram filtering and banded alignment.

Benchmark items are cut into overlapping segments. A place where a segment of m characters
occurs with at most e edits shares m - q + 1 - q e of its q-grams, all within e diagonals.
Shared q-grams are counted in overlapping diagonal bands, bands below that bound are
discarded, and the rest are verified by aligning the segment within its band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.text_batches import mix, slices, text_bytes

GRAM = 12
# Bytes of the shortest excerpt of a longer item that is surely found.
SHORTEST = 100
EDIT_RATE = 0.05
# Characters of benchmark text one pass over the documents searches for.
ITEMS_AT_ONCE = 4_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[0x09:0x0E] = 0x20
_TABLE_BITS = 22


def grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` bytes; A-Z count as a-z and white space as a space."""
    plain = _PLAIN[data]
    if len(plain) < GRAM:
        return np.empty(0, np.uint64)
    size, total = len(plain) - GRAM + 1, np.zeros(len(plain) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += plain[k:k + size]
    return mix(total)


def edit_budget(length: int, rate: float = EDIT_RATE) -> int:
    """Edits allowed in a segment: the rate of its length, while the q-gram bound stays positive."""
    return max(0, min(int(length * rate), (length - GRAM) // GRAM))


def best_distance(segment: np.ndarray, region: np.ndarray, most: int) -> int:
    """Fewest edits that turn ``segment`` into a part of ``region``, or more than ``most``.

    ``region`` starts at the lowest diagonal of the band, so row i reaches columns i to
    i + width only.
    """
    width = len(region) - len(segment) + 1
    if width < 1:
        return most + 1
    spots = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, char in enumerate(segment):
        change = row + (region[i:i + width] != char)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - spots) + spots
        if row.min() > most:
            return most + 1
    return int(row.min())


class SegmentIndex:
    """The q-grams of all benchmark segments.

    A segment begins every third of ``shortest`` and fills the rest of it, so every excerpt of that length holds a whole one."""

    def __init__(self, items: list[tuple[int, str]], rate: float, shortest: int = SHORTEST):
        self.items, self.texts, keys, owners, places = [], [], [], [], []
        step = shortest // 3
        self.segment = shortest - step + 1
        for item, text in items:
            data = _PLAIN[np.frombuffer((text or "").encode(), np.uint8)]
            last = max(0, len(data) - self.segment)
            for at in sorted({*range(0, last, step), last}):
                part = data[at:at + self.segment]
                if len(part) >= GRAM:
                    found = grams(part)
                    keys.append(found)
                    owners.append(np.full(len(found), len(self.texts)))
                    places.append(np.arange(len(found)))
                    self.items.append(item)
                    self.texts.append(part)
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners, self.places = (np.concatenate(x)[order] if x else np.empty(0, np.int64) for x in (owners, places))
        self.lengths = np.array([len(x) for x in self.texts], np.int64)
        self.budgets = np.array([edit_budget(n, rate) for n in self.lengths], np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of all verified segments; places count UTF-8 bytes."""
        data, offsets = text_bytes(texts)
        found = grams(data)
        spots = np.flatnonzero(self.table[found >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.keys, found[spots], side) for side in ("left", "right"))
        text = np.searchsorted(offsets, spots, "right") - 1
        inside = (high > low) & (spots + GRAM <= offsets[text + 1])
        spots, low, many, text = spots[inside], low[inside], (high - low)[inside], text[inside]
        if not len(spots):
            return []
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner, text = self.owners[entry], np.repeat(text, many)
        diagonal = np.repeat(spots, many) - self.places[entry] - offsets[text] + self.segment
        # Bands hold twice the budget and begin every budget, so some band holds all grams of a match.
        step = self.budgets[owner] + 1
        band, most_bands = diagonal // step + 1, int(diagonal.max()) + 2
        place = (text * len(self.texts) + owner) * most_bands + band
        place, counts = np.unique(np.concatenate([place, place - 1]), return_counts=True)
        need = np.maximum(1, self.lengths - GRAM + 1 - GRAM * self.budgets)
        place = place[counts >= need[place // most_bands % len(self.texts)]]
        out = []
        for text, owner, band in zip(place // most_bands // len(self.texts), place // most_bands % len(self.texts),
                                     place % most_bands - 1):
            segment, most = self.texts[owner], int(self.budgets[owner])
            whole = data[offsets[text]:offsets[text + 1]]
            start = band * (most + 1) - self.segment
            low, high = start - most, start + 3 * most + 2 + len(segment)
            region = np.zeros(high - low, np.uint8)  # zeros stand for what lies outside the text
            inner = _PLAIN[whole[max(0, low):max(0, high)]]
            region[max(0, -low):max(0, -low) + len(inner)] = inner
            if (edits := best_distance(segment, region, most)) <= most:
                out.append((int(text), self.items[owner], max(0, int(start)), min(len(whole), int(start) + 2 * most + len(segment)), edits))
        return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE,
                            shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for every document (doc_id, text) and benchmark item
    (item_id, text) of which it holds a segment; the least edits of all segments count.

    Every unchanged excerpt of ``shortest`` UTF-8 bytes (36 at least) is found. A shorter item is searched for as a whole,
    without edits below 24 bytes; items under 12 bytes are too short to tell a copy and match nothing. ``start`` and ``end`` (UTF-8 bytes) span all matched segments, up to the band's width.
    Null texts on either side match nothing, repeated rows count as one. The benchmark is
    searched for in parts of bounded size, each in its own pass over the documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(
        F.octet_length("text") >= GRAM).distinct()
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEMS_AT_ONCE) + 1

    def searcher(index: SegmentIndex):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, part in slices(batch.column(1)):
                    rows = index.search(part)
                    columns = list(zip(*rows)) or [[]] * 5
                    ids = batch.column(0).take(pa.array([start + k for k in columns[0]], pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns[1:])],
                                                     ["doc_id", "item_id", "start", "end", "edits"])
        return search

    found = None
    for part in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        rows = texts.mapInArrow(searcher(SegmentIndex([tuple(r) for r in chosen], rate, shortest)),
                                "doc_id long, item_id long, start long, end long, edits long")
        found = rows if found is None else found.union(rows)
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))
