"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of 50 words. Each passage is described by how its kinds of
characters follow one another and by how much its words repeat. A small network encodes the
passages, a gated attention weighs them, and the weighted sum decides the document's
score. Only document labels are needed: the attention learns which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.examples import sample_examples
from caseatlas.llm.text_batches import mix, placed_words, slices, text_bytes

# Labelled documents to learn from.
EXAMPLES = 8000
PASSAGE_WORDS = 50
HIDDEN, ATTENTION = 16, 8
ROUNDS, RATE, DECAY, BATCH = 12, 0.01, 1e-4, 64

# Character kinds: space, line break, small and capital letter, digit, sentence mark, other mark, beyond ASCII.
_KIND = np.full(256, 6, np.uint8)
_KIND[[0x20, 0x09]] = 0
_KIND[0x0A:0x0E] = 1
_KIND[97:123] = 2
_KIND[65:91] = 3
_KIND[48:58] = 4
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 5
_KIND[128:] = 7
FEATURES = 64 + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages start; a blank text is one passage of zeros."""
    data, offsets = text_bytes(texts)
    words, first, starts = placed_words(data, offsets)
    sizes = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    bags = np.concatenate([[0], np.cumsum(sizes)])
    features = np.zeros((bags[-1], FEATURES), np.float32)
    if not len(words):
        return features, bags
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    passage = bags[text] + (np.arange(len(words)) - first[text]) // PASSAGE_WORDS
    # A word's characters reach to the next word or the end of the text.
    ends = np.append(starts[1:], len(data))
    last = first[1:][np.diff(first) > 0] - 1
    ends[last] = offsets[text[last] + 1]
    spans = ends - starts
    at = np.arange(spans.sum()) + np.repeat(starts - np.cumsum(spans) + spans, spans)
    kind, owner = _KIND[data[at]].astype(np.int64), np.repeat(passage, spans)
    same = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[1:] * 64 + kind[:-1] * 8 + kind[1:])[same], minlength=bags[-1] * 64).reshape(-1, 64)
    features[:, :64] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    count = np.maximum(1, np.bincount(passage, minlength=bags[-1]))
    distinct = np.unique(mix(words ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))), return_index=True)[1]
    again = np.flatnonzero((words[1:] == words[:-1]) & (passage[1:] == passage[:-1]))
    features[:, 64] = np.bincount(passage[distinct], minlength=bags[-1]) / count
    features[:, 65] = np.bincount(passage[again], minlength=bags[-1]) / count
    features[:, 66] = np.log1p(np.bincount(passage, spans, minlength=bags[-1]) / count)
    features[:, 67] = np.log1p(count) * (np.bincount(passage, minlength=bags[-1]) > 0)
    return features, bags


class AttentionModel:
    """Passage encoder, gated attention and document score, trained by Adam on whole bags."""

    def __init__(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray):
        random = np.random.default_rng(11)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.02
        size = features.shape[1]
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        # Encoder, attention content, attention gate, attention weights and document score.
        self.weights = [draw(size, HIDDEN), np.zeros(HIDDEN, np.float32), draw(HIDDEN, ATTENTION), draw(HIDDEN, ATTENTION),
                        draw(ATTENTION), draw(HIDDEN), np.zeros(1, np.float32)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(ROUNDS):
            shuffled = random.permutation(len(labels))
            for chosen in np.array_split(shuffled, max(1, len(labels) // BATCH)):
                sizes = np.diff(bags)[chosen]
                edges = np.concatenate([[0], np.cumsum(sizes)])
                rows = np.arange(edges[-1]) + np.repeat(bags[chosen] - edges[:-1], sizes)
                step += 1
                for k, slope in enumerate(self._slopes(features[rows], edges, labels[chosen])):
                    slope = slope + DECAY * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _forward(self, features: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, shift, content, gate, attend, decide, offset = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ encode + shift)
        c, g = np.tanh(h @ content), 1 / (1 + np.exp(-(h @ gate)))
        a = np.exp((c * g) @ attend)
        owner = np.repeat(np.arange(len(bags) - 1), np.diff(bags))
        a /= np.add.reduceat(a, bags[:-1])[owner]
        z = np.add.reduceat(a[:, None] * h, bags[:-1])
        return x, h, c, g, a, owner, z, 1 / (1 + np.exp(-(z @ decide + offset)))

    def _slopes(self, features: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, content, gate, attend, decide, _ = self.weights
        x, h, c, g, a, owner, z, p = self._forward(features, bags)
        error = (p - labels) / len(labels)
        dz = error[:, None] * decide
        part = (h * dz[owner]).sum(axis=1)
        ds = a * (part - np.add.reduceat(a * part, bags[:-1])[owner])
        dc, dg = ds[:, None] * attend * g * (1 - c * c), ds[:, None] * attend * c * g * (1 - g)
        dh = (a[:, None] * dz[owner] + dc @ content.T + dg @ gate.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dc, h.T @ dg, (c * g).T @ ds, z.T @ error, error.sum(keepdims=True)]

    def score(self, features: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score from 0 to 1, and the number, from 0, of the passage with most weight."""
        *_, a, owner, _, p = self._forward(features, bags)
        order = np.lexsort((np.arange(len(a)), -a, owner))
        return p.astype(np.float64), order[bags[:-1]] - bags[:-1]


def train_quality(labelled: DataFrame, examples: int = EXAMPLES) -> AttentionModel | None:
    """Learn from about ``examples`` rows (doc_id, text, label); nothing without both labels.

    Spark describes the passages; only their features reach the driver.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                features, bags = passages(texts)
                rows = [features[a:b].astype(np.float16).tobytes() for a, b in zip(bags[:-1], bags[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)),
                                                  pa.array(rows, pa.binary())], ["doc_id", "label", "passages"])

    rows = sorted(sample_examples(labelled, examples).select("doc_id", "text", "label").mapInArrow(
        describe, "doc_id long, label int, passages binary").collect(), key=lambda r: (r[0] is None, r[0], r[2]))
    if len({r[1] for r in rows}) < 2:
        return None
    bags = np.cumsum([0] + [len(r[2]) // (2 * FEATURES) for r in rows])
    features = np.frombuffer(b"".join(r[2] for r in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return AttentionModel(features, bags, np.array([r[1] for r in rows], np.float32))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """(doc_id, score, passage) for every row of ``documents`` (doc_id, text), over its whole text.

    ``passage`` is the number, from 0, of the passage that weighed most. Null and blank
    texts are scored as one passage without words; repeated rows are scored each. Without
    a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                features, bags = passages(texts)
                scores, most = model.score(features, bags) if model else (np.full(len(texts), 0.5), np.zeros(len(texts), np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(scores), pa.array(most, pa.int64())],
                                                 ["doc_id", "score", "passage"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, passage long")
