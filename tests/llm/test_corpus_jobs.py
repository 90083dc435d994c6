"""Corpus jobs against plain computations over small made-up documents, odd rows included."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseatlas.llm import language_model, queries
from caseatlas.llm.decontamination import SegmentIndex, find_benchmark_passages
from caseatlas.llm.language_model import discounts, score_texts, train
from caseatlas.llm.license_scan import SENTENCES, beginnings, hints, identified, known_sentences, scan_licenses
from caseatlas.llm.mixing import mixed_documents, schedule, source_targets, taken_words
from caseatlas.llm.near_duplicates import may_reach, near_duplicate_groups, registers
from caseatlas.llm.quality import score_quality, train_quality
from caseatlas.llm.secret_scan import base_spans, scan_secrets
from caseatlas.llm.sharding import shard_documents
from caseatlas.llm.text_batches import word_hashes
from caseatlas.llm.top_k import top_k
from caseatlas.llm.toxicity import BlockMaxIndex, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ran sel tik vom zup".split()]
ODD = [None, "", " \t\n\v\f\r ", "one", "Two words", "é ß x", "x" * 70_000, "long " * 30_000]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)], schema)


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def clashing(df):
    """Extra columns named like those the jobs add or use inside."""
    return df.withColumns({c: F.lit("x") for c in ("size", "start", "score", "slot", "shard", "label", "component_id", "sketch", "l", "d")})


def test_words_match_a_regular_expression():
    texts = ODD + ["  A b\nA", "b a", "a" * 5 + " " + "A" * 5]
    hashes, first = word_hashes(pa.array(texts, pa.string()))
    named = {}
    for text, a, b in zip(texts, first[:-1], first[1:]):
        words = words_of(text)
        assert len(words) == b - a
        for word, value in zip(words, hashes[a:b]):
            assert named.setdefault(word, value) == value
    assert len(set(named.values())) == len(named)


def near_copies():
    """One text under many random edits, its original in the middle, and odd rows."""
    source, rng = prose(1, 120), random.Random(2)
    texts = []
    for k in range(60):
        copy = list(source)
        for _ in range(rng.choice((0, 1, 1, 2, 3, 4, 6))):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts.insert(30, " ".join(source))
    return texts + [texts[0].upper(), "one", "Two words", "two\twords"] + ODD


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    texts = near_copies()
    sets = [{tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := words_of(t)) else set() for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicate_groups(clashing(frame(spark, texts)), size, percent).collect()}
    assert got == {k: (len(s), root(k)) for k, s in enumerate(sets)}


def test_texts_of_one_document_share_its_group(spark):
    a, b, c = (" ".join(prose(k, 60)) for k in range(3))
    rows = spark.createDataFrame([(5, a), (5, b), (5, b), (3, a), (1, b), (4, c), (7, c), (5, None)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_shingles"] > 0, r["component_id"]) for r in near_duplicate_groups(rows).collect())
    assert got == [(1, True, 1), (3, True, 1), (4, True, 4), (5, False, 5), (5, True, 1), (5, True, 1), (5, True, 1), (7, True, 4)]


def test_sketch_likelihood_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2)
    for shared, kept in ((1840, True), (600, False)):  # similarity 0.85 and 0.18
        a, b = pool[:2000], np.concatenate([pool[:shared], pool[2000:4000 - shared]])
        drawn = [registers(x)[None] for x in (a, b)]
        assert may_reach(*drawn, np.array([2000]), np.array([2000]), 85)[0] == kept


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_matches_plain_counts(spark, order):
    texts = [" ".join(prose(k, 5 + 7 * k)) for k in range(30)] + [" ".join(prose(3, 20))] * 6 + ODD[:6]
    unseen = ["neverseen ceran", " ".join(prose(4, 9)) + " neverseen " + " ".join(prose(5, 9))]
    rows = {r["doc_id"]: r for r in score_texts(clashing(frame(spark, texts + unseen)), train(frame(spark, texts), order)).collect()}
    tokens = [words_of(t) + [""] for t in texts]
    words = collections.Counter(w for t in tokens for w in t)
    runs = lambda t: [tuple(([None] * order + t)[k + 1:k + 1 + order]) for k in range(len(t))]
    counts = {order: collections.Counter(r for t in tokens for r in runs(t))}
    for k in range(order - 1, 0, -1):
        counts[k] = collections.Counter(r[1:] for r in counts[k + 1])
    off = {k: discounts([sum(n == m for n in c.values()) for m in (1, 2, 3, 4)]) for k, c in counts.items()}
    following = collections.defaultdict(list)
    for c in counts.values():
        for r, n in c.items():
            following[r[:-1]].append(n)

    def chance(run):
        lower = chance(run[1:]) if len(run) > 1 else 1 / (len(words) + 1)
        after, n, d = following[run[:-1]], counts[len(run)][run], off[len(run)]
        return (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in after) * lower) / sum(after) if after else lower

    history = runs(tokens[9])[5][1:]
    assert sum(chance((*history, w)) for w in [*words, "neverseen"]) == pytest.approx(1)
    total = sum(map(len, tokens))
    for k, t in enumerate([*tokens, *(words_of(t) + [""] for t in unseen)]):
        assert (rows[k]["n_tokens"], rows[k]["n_known"], rows[k]["train_tokens"]) == (len(t), sum(words[x] > 0 for x in t), total)
        assert rows[k]["base_score"] == pytest.approx(sum(math.log10((words[x] + .1) / (total + .1 * (len(words) + 1))) for x in t))
        assert rows[k]["score"] == pytest.approx(sum(math.log10(chance(r)) for r in runs(t)))


def test_language_model_sends_repeated_words_and_contexts_once(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 50)
    batches = [pa.record_batch([pa.array([" ".join(prose(1, 30))] * 4)], ["text"]) for _ in range(10)]
    sent = [part for rows in language_model._count_words(iter(batches), 3) for part in rows.column("part").to_pylist()]
    assert sent and len(sent) == len(set(sent))
    runs = np.array([[7] * 500, [9] * 500, range(500)], np.uint32)
    keys, _, _ = language_model._summed(runs, np.ones((1, 500), np.uint8), 6)
    assert len(keys) == 500 and len(set(keys >> np.uint64(58))) == 1


def test_mix_reaches_targets_in_even_order(spark):
    texts = [" ".join(prose(k, 40 + k)) for k in range(200)] + ODD
    documents = frame(spark, texts)
    rows = taken_words(clashing(documents).unionByName(clashing(documents.filter("doc_id = 5"))), block_words=64).collect()
    assert len(rows) == len(texts) + 1
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(r["size"] for r in rows), abs=3)
    assert all(r["size"] == len(words_of(texts[r["doc_id"]])) and r["taken"] <= 3 * r["size"] for r in rows)
    sums = collections.Counter()
    for r in rows:
        sums[r["target"]] += r["taken"]
    assert all(abs(taken - target) <= 1 for target, taken in sums.items())
    mixed = mixed_documents(clashing(documents), block_words=64)
    assert mixed.columns == clashing(documents).columns and {r["size"] for r in mixed.select("size").distinct().collect()} == {"x"}


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 90), ("d", 0)], "source string, size long")
    targets = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5 and, for the null source, 2: a and null stop at three times their size, then b and c share.
    assert targets == pytest.approx({"a": 30, "b": 900 * 2 / 3, "c": 300, "d": 0, None: 270})
    assert all(targets[s] <= 3 * n for s, n in (("a", 10), ("b", 1000), ("c", 100), (None, 90), ("d", 0)))


def test_first_slots_follow_the_schedule(spark):
    # Equal texts: only the schedule says when the mix takes a document.
    documents = spark.createDataFrame([(k, "a b c d", "xyz"[k % 3]) for k in range(1200)], "doc_id long, text string, source string")
    rows = [r for r in taken_words(documents, weights=(2, 1, 1), passes=3, block_words=4).collect() if r["taken"]]
    order = ["xyz"[r["doc_id"] % 3] for r in sorted(rows, key=lambda r: r["first_slot"])]
    assert len({r["first_slot"] for r in rows}) == len(rows)
    for n in range(50, 700, 50):
        assert abs(order[:n].count("x") - n / 2) <= 8 and abs(order[:n].count("y") - n / 4) <= 8


def test_schedule_spreads_every_source(spark):
    targets = spark.createDataFrame([("a", 5000.0), ("b", 2500.0), (None, 2500.0)], "source string, target double")
    rows = schedule(targets, 10).orderBy("slot").collect()
    assert len({r["slot"] for r in rows}) == len(rows) == 1000
    for source, share in (("a", 0.5), ("b", 0.25), (None, 0.25)):
        turns = [r["turn"] for r in rows if r["source"] == source]
        assert turns == list(range(len(turns)))
        for n in range(50, 1000, 50):
            assert abs(sum(r["source"] == source for r in rows[:n]) - share * n) <= 8


def test_shards_move_only_to_the_new_one(spark):
    documents = frame(spark, ["t"] * 3000 + ODD).union(frame(spark, ["t"]))
    rows = shard_documents(clashing(documents), 16).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 16
    assert 100 < sum(r["grown_shard"] == 16 for r in rows) < 260


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[40:60] = vectors[0]
    vectors[7] = 0
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (900, None), (901, [1, None] + [0] * 6), (None, [1] * 8), (950, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k(table, table.filter("vec_id % 50 = 0"), 5).collect())
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ vectors[k]), k) for k in range(300) if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert got == want


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"say password={key(18)} ok internationalisation 1234567890123456" for _ in range(120)]
    bare = key(18)
    texts += [f"é {bare} end", 'secret = token = "abcdef"', "API_KEY: abc", "AKIA" + "Q7" * 8 + " AKIA123", key(30), *ODD]
    rows = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in scan_secrets(clashing(frame(spark, texts))).collect()}
    assert rows[0] == [("assign", 4, 31)]
    assert rows[120] == [("format", 2, 20)]
    assert rows[121] == [] and rows[122] == []
    assert rows[123] == [("access", 0, 20)] and rows[124] == [("hex", 0, 30)]
    assert all(rows[k] == [] for k in range(125, len(texts)))
    assert base_spans(None) == []


def test_licences_by_sentence_order(spark):
    body = lambda *names: ".\n".join(SENTENCES[n].capitalize() for n in names) + "."
    texts = [body("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse"), body("bsd-conditions", "bsd-source", "bsd-binary"),
             body("bsd-source", "bsd-conditions"), "Prose here. Released under the MIT License. More prose.",
             "# Licensed under the Apache License, Version 2.0.\nnext", body("mit-grant", "mit-notice"), *ODD]
    found = collections.defaultdict(list)
    for r in scan_licenses(clashing(frame(spark, texts))).collect():
        found[r["doc_id"]].append(r["license"])
        assert 0 <= r["start"] < r["end"] <= len(texts[r["doc_id"]])
    assert found == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 3: ["MIT"], 4: ["Apache-2.0"], 5: ["MIT"]}


def test_licence_tags_and_headers_of_source_files(spark):
    texts = ["// SPDX-License-Identifier: MIT\n// Copyright 2020 Someone\nint x;", "Copyright 2020 Someone. SPDX-License-Identifier: Apache-2.0\nimport os",
             "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with\n"
             " * this file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "<!-- SPDX-License-Identifier: ISC -->\n<p>"]
    rows = {r["doc_id"]: (r["license"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in scan_licenses(frame(spark, texts)).collect()}
    assert {k: v[0] for k, v in rows.items()} == {0: "MIT", 1: "Apache-2.0", 2: "MPL-2.0", 3: "ISC"}
    assert rows[1][1] == "SPDX-License-Identifier: Apache-2.0" and rows[2][1].endswith("v. 2.0.")


@pytest.mark.parametrize("written", ["This file has a license. {}. More prose.", "A license:\n# {}\n# more prose", "Some prose. {}. More prose.", "{}"])
def test_every_known_licence_sentence_is_found(written):
    known = known_sentences()
    begun, hinting = beginnings(known), hints(known)
    for sentence, name in known.items():
        for text in (sentence, sentence.capitalize(), sentence.replace(" ", "\n# ", 4)):
            assert [x[0] for x in identified(written.format(text), known, begun, hinting)] == [name], text


def test_benchmark_passages_with_edits(spark):
    items = [" ".join(prose(1000 + k, 30)) for k in range(6)]
    edited = items[1][:60] + "q" + items[1][62:120] + "zz" + items[1][120:]
    texts = [f"intro {items[0].upper()} outro", edited, items[2][:100] + " ".join(prose(5, 40)), items[3].replace(" ", "\n"),
             " ".join(prose(9, 3000)), items[4][:-3], "so zwölf boxkämpfer jagen", "so zwölf boxkampfer jagen short", *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (77, None), (78, ""), (79, "short"), (80, "Zwölf Boxkämpfer")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_passages(clashing(frame(spark, texts)), benchmark).collect()}
    assert got.keys() == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 4), (6, 80)}
    assert got[0, 0] == got[3, 3] == 0 and got[1, 1] <= 8


@pytest.mark.parametrize("shortest", [60, 100])
def test_every_excerpt_of_the_shortest_length_is_found(shortest):
    item = " ".join(prose(77, 60))
    index = SegmentIndex([(5, item)], 0.05, shortest)
    around = [" ".join(prose(k, 12)) for k in (78, 79)]
    excerpts = [around[0] + item[k:k + shortest] + around[1] for k in range(len(item) - shortest)]
    found = index.search(pa.array(excerpts + [" ".join(prose(k, 400)) for k in range(200, 260)]))
    assert {x[0] for x in found} == set(range(len(excerpts)))
    for text, _, start, end, _ in found:
        assert start < len(around[0]) + shortest and end > len(around[0])


def test_block_search_equals_full_scan():
    rng = np.random.default_rng(4)
    examples = []
    for k in range(400):
        terms = sorted(rng.choice(30, rng.integers(1, 5), replace=False).tolist())
        weights = rng.integers(1, 4, len(terms)) * 1.0
        examples.append((k, k % 2, terms, (weights / np.linalg.norm(weights)).tolist()))
    index = BlockMaxIndex(examples, 30)
    full = np.zeros((400, 30))
    for row, k in enumerate(index.ids):
        full[row, examples[k][2]] = examples[k][3]
    for _, _, terms, weights in examples[:50]:
        places, cosines = index.nearest(terms, weights, 10)
        scores = (full[:, terms] @ weights).round(12)
        want = np.lexsort((np.arange(400), -scores))[:10]
        assert (places == want).all() and cosines == pytest.approx(scores[want])


def test_classifiers_learn_held_out_texts(spark):
    # Insults and junk are made up for the test.
    texts, toxic, good = [], [], []
    for k in range(600):
        words = prose(3000 + k, 60 + k % 50)
        toxic.append(int(k % 5 == 0))
        good.append(int(k % 4 != 0))
        if toxic[-1]:
            words[k % 40] = random.Random(k).choice(("grobnik", "flumperous"))
        if not good[-1]:
            words = words[:20] + [w.upper() + "!!" for w in words[20:]]
        texts.append(" ".join(words))
    documents = frame(spark, texts + ODD)
    for labels, score in ((toxic, lambda d, t: score_toxicity(d, t)), (good, lambda d, t: score_quality(d, train_quality(t)))):
        known = spark.createDataFrame([(k, texts[k], labels[k]) for k in range(400)] + [(None, None, None)], "doc_id long, text string, label int")
        rows = {r["doc_id"]: r["score"] for r in score(clashing(documents), known).collect()}
        assert len(rows) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in rows.values())
        assert np.mean([(rows[k] >= 0.5) == labels[k] for k in range(400, 600)]) > 0.95


def test_toxic_words_are_told_from_harmless_ones_with_their_stem(spark):
    # Insults are made up for the test; each stands in few texts, and harmless words begin alike.
    rng, rows = random.Random(6), []
    for k in range(800):
        words = prose(5000 + k, 60)
        words[::20] = ["grobni" + rng.choice("aeiouy" if k % 8 == 0 else "bcdfgh") + rng.choice("lmr") for _ in range(3)] if k % 4 == 0 else words[::20]
        rows.append((k, " ".join(words), int(k % 8 == 0)))
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, label int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(frame(spark, [r[1] for r in rows]), known).collect()}
    assert np.mean([scores[k] >= 0.5 for k in range(400, 800) if k % 8 == 0]) > 0.9
    assert not any(scores[k] >= 0.5 for k in range(400, 800) if k % 8)


def test_empty_tables(spark):
    none, one = frame(spark, ["x"]).limit(0), frame(spark, ["some text"])
    labels = spark.createDataFrame([], "doc_id long, text string, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    for job in (near_duplicate_groups, taken_words, mixed_documents, shard_documents, scan_secrets, scan_licenses,
                lambda d: score_texts(d, train(none)), lambda d: score_toxicity(d, labels),
                lambda d: score_quality(d, train_quality(labels)), lambda d: find_benchmark_passages(d, items)):
        assert job(none).count() == 0
        job(one).collect()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(vectors, vectors).count() == 0


def test_queries_cover_every_document(spark, small_folder):
    count = spark.read.parquet(f"{small_folder}/documents.parquet").count()
    for query in (queries.secret_spans, queries.quality_scores, queries.near_duplicates, queries.toxicity_scores,
                  queries.source_mix, queries.language_model_scores, queries.document_shards):
        assert query(spark, small_folder).count() == count
