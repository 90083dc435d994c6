"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A-Z count as a-z; all other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; longer single texts are still taken whole.
SLICE_BYTES = 1 << 21

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20200122)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTE_VALUE[~_IS_WORD] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _STEP, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column of about ``SLICE_BYTES`` each, with their first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the position of its first word (one more at the end)."""
    return placed_words(*text_bytes(texts))[:2]


def placed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, for the bytes of texts, with the byte at which every word starts."""
    none = np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64)
    if not len(data):
        return none
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    longest = 1 << int(spans.max()).bit_length()
    values = _BYTE_VALUE[data[starts[0]:]] * _powers(longest)[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets), starts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in order, of all runs of ``size`` words; fewer words form one run."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        total = mix(total * _STEP + words[k:k + runs])
    return np.unique(total)
