"""Find credentials by patterns and by learned formats.

Three patterns give the base findings. Their values are the labelled credentials from
which one probabilistic automaton per kind is inferred: the prefix tree of the values is
built level by level, and states of a level whose next characters are statistically
compatible are merged, so lengths and fixed parts stay exact while random parts become
general. Every other candidate string is then scored by its likelihood under each format
and reported when it is as likely as the credentials themselves and far likelier than an ordinary word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.session import stored


# Finding kinds in report order; LEARNED marks what only the learned formats find.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
_PATTERNS = (
    re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               re.ASCII | re.IGNORECASE),
    re.compile(r"(AKIA[A-Z0-9]+)"),
    re.compile(r"([0-9a-f]{24,})"),
)
_LEAST = (6, 20, 24)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")

# Distinct values per kind, and long words, that are learned from.
EXAMPLES = 2000
# Chance that states with the same distribution are kept apart.
ALPHA = 0.01
# Log-probability of a character or an end that a state has never shown.
UNSEEN = math.log(1e-6)
# How much likelier than an ordinary string a finding must be, in natural logarithms.
MARGIN = 10.0


def base_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of all pattern findings, in order."""
    found = []
    for kind, (pattern, least) in enumerate(zip(_PATTERNS, _LEAST)):
        found += [(m.start(), kind, m.end(), m[1]) for m in pattern.finditer(text or "") if len(m[1]) >= least]
    return sorted(found)


class FormatAutomaton:
    """A probabilistic automaton over strings, inferred by merging compatible states of each level."""

    def __init__(self, examples: list[str]):
        self.steps: list[dict[str, tuple[int, float]]] = []
        self.ends: list[float] = []
        level = [list(examples)]
        depth = 0
        while level:
            following, reached = [], len(self.steps) + len(level)
            for members in level:
                branches = defaultdict(list)
                for x in members:
                    if len(x) > depth:
                        branches[x[depth]].append(x)
                ended = len(members) - sum(map(len, branches.values()))
                self.ends.append(math.log(ended / len(members)) if ended else UNSEEN)
                step = {}
                for char, rest in sorted(branches.items(), key=lambda b: (-len(b[1]), b[0])):
                    shape = Counter(x[depth + 1:depth + 2] for x in rest)
                    for k, (held, seen) in enumerate(following):
                        if self._compatible(shape, len(rest), seen, len(held)):
                            held += rest
                            seen.update(shape)
                            break
                    else:
                        k = len(following)
                        following.append((rest, shape))
                    step[char] = (reached + k, math.log(len(rest) / len(members)))
                self.steps.append(step)
            level = [members for members, _ in following]
            depth += 1
        # Per character, so that long credentials do not make short strings look likely.
        scores = sorted(self.score(x) / (len(x) + 1) for x in examples)
        self.typical = scores[len(scores) // 100] - 0.2 if scores else math.inf

    @staticmethod
    def _compatible(a: Counter, n: int, b: Counter, m: int) -> bool:
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return all(abs(a[x] / n - b[x] / m) <= bound for x in {*a, *b})

    def score(self, text: str) -> float:
        """Log-likelihood of ``text``; minus infinity once it leaves the automaton."""
        state, total = 0, 0.0
        for char in text:
            step = self.steps[state].get(char) if self.steps else None
            if step is None:
                return -math.inf
            state, total = step[0], total + step[1]
        return total + self.ends[state] if self.steps else -math.inf


class OrdinaryText:
    """Character pairs of long words, as the alternative to every format."""

    def __init__(self, examples: list[str]):
        self.pairs, self.firsts = Counter(), Counter()
        for x in examples:
            self.pairs.update(zip("^" + x, x + "$"))
            self.firsts.update("^" + x)

    def score(self, text: str) -> float:
        return sum(math.log((self.pairs[p] + 0.01) / (self.firsts[p[0]] + 1)) for p in zip("^" + text, text + "$"))


def learn_formats(documents: DataFrame, examples: int = EXAMPLES) -> tuple[list[FormatAutomaton], OrdinaryText]:
    """Automata of the credentials that the patterns find in all texts.

    At most ``examples`` distinct values per kind, chosen by their hash, reach the driver.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                spans = base_spans(text)
                found.update((kind, value) for _, kind, _, value in spans)
                if word := next((m[0] for m in _CANDIDATE.finditer(text or "") if m[0].isalpha()), None):
                    found.add((len(KINDS), word))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()),
                                              pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    seen = stored(documents.select(F.col("text").cast("string")).mapInArrow(values, "kind int, value string").distinct(), "credentials")
    chosen = [[r[0] for r in seen.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
               .limit(examples).select("value").collect()] for kind in range(len(KINDS) + 1)]
    return [FormatAutomaton(x) for x in chosen[:-1]], OrdinaryText(chosen[-1])


def scan_secrets(documents: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id and spans, an array of (kind, start, end).

    Positions count characters, the end is exclusive. Spans are in order of start, then
    kind; findings of the learned formats have the kind ``format`` and never overlap a
    pattern's. A null or empty text has no spans. Repeated rows are scanned each.
    """
    formats, ordinary = learn_formats(documents, examples)

    def scan(text: str | None) -> list[dict]:
        found = [(start, kind, end) for start, kind, end, _ in base_spans(text)]
        taken = [(start, end) for start, _, end in found]
        for m in _CANDIDATE.finditer(text or ""):
            likely = max((x for f in formats if (x := f.score(m[0])) >= f.typical * (len(m[0]) + 1)), default=-math.inf)
            if likely > -math.inf and likely - ordinary.score(m[0]) >= MARGIN:
                if not any(a < m.end() and m.start() < b for a, b in taken):
                    found.append((m.start(), len(KINDS), m.end()))
        return [{"kind": (*KINDS, LEARNED)[kind], "start": start, "end": end} for start, kind, end in sorted(found)]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([scan(x.as_py()) for x in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
