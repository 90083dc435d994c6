"""Whitening, ranked search and web archives against plain computations on small rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from caseatlas.llm import lexical_search, queries, web_archive
from caseatlas.llm.hot_keys import join_groups
from caseatlas.llm.whitening import whiten
from pyspark.sql import functions as F


def test_one_group_with_most_rows_joins_whole(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("k"))
    groups = rows.groupBy("k").agg(F.count(F.lit(1)).alias("members"))
    joined = join_groups(rows, groups, "k", rows.count(), F.xxhash64("id"))
    assert joined.select("id").distinct().count() == joined.count() == 20_000
    assert joined.filter("k = -1").agg(F.max("members")).first()[0] == 13_333


# Whitening ------------------------------------------------------------------
VECTORS = [[1, 2, 3], [4, 0, 1], [1, 2, 3], [7, 7, -2], [0, -5, 4], [1, 2, 3], [3, 3, 3]]


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors_match_numpy(spark, by_copies):
    rows = [(i, v, "kept") for i, v in enumerate(VECTORS)] + [(90, None, ""), (91, [1, None, 2], ""), (92, [1, 2], "")]
    frame = spark.createDataFrame(rows, "id int, vector array<long>, whitened string")
    result, fit, error = whiten(frame, by_copies=by_copies)
    found = {row["id"]: row["whitened"] for row in result.collect()}
    fitted = np.array(VECTORS if by_copies else sorted(set(map(tuple, VECTORS))), float)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (np.array(VECTORS) - fitted.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert set(found) == set(range(7)) and fit.size == len(fitted) and fit.sums == tuple(fitted.sum(0).astype(int))
    assert np.allclose(np.abs([found[i] for i in range(7)]), np.abs(expected)) and error < 1e-9
    assert np.allclose(fit.shares, values[::-1] / values.sum())


def test_whitening_without_rows_or_variance(spark):
    schema = "id int, vector array<long>"
    none, fit, error = whiten(spark.createDataFrame([(1, None), (2, [])], schema))
    assert none.count() == 0 and none.columns == ["id", "vector", "whitened"] and fit is None and error is None
    equal, fit, _ = whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema))
    assert [row["whitened"] for row in equal.collect()] == [[], []] and fit.size == 1


def test_whitened_embeddings_query(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(30)]
    rows += [(30, rows[0][1]), (31, None), (32, [0.5, None, 0.0, 0.0, 0.0, 0.0]), (33, [float("nan")] + [0.0] * 5), (34, [float("inf")] + [0.0] * 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    kept = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in rows[:31]}
    distinct = sorted(set(map(tuple, kept.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in range(31) for c in range(1, 5)}
    for row in found:
        assert row["n"] == n and row["deviation"] == sum((n * x - s) ** 2 for x, s in zip(kept[row["vec_id"]], sums))
        assert row["identity_error"] < 1e-9 and 0 < row["explained"] < 1


# Ranked search ---------------------------------------------------------------
def ranked(documents, items, k=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(map(bool, sizes)), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    for item_id, text in items:
        scores = []
        for (doc_id, count), size in zip(counts, sizes):
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (
                10**9 * count[t] // (1000 * count[t] + 8 * (10 + 90 * size * n_docs // total))) for t in set(terms(text)) if count[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("postings, terms", [(2_000_000, 50_000), (300, 20)])
def test_search_equals_scoring_every_document(spark, monkeypatch, postings, terms):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "-- \t!"), (303, "Straße, ÉCOLE W1_w2"), (304, "straße école"), (None, "w1 w2 w3"),
                  (305, documents[5][1]), (306, documents[5][1]), (307, " ".join(words))]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(20, None), (21, "nowhere"), (22, "Straße w1"), (23, documents[5][1])]
    found = lexical_search.rank_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                                          spark.createDataFrame(items, "query_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(documents, items))


def test_search_of_empty_tables(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "query_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "query_id long, text string")
    assert lexical_search.rank_documents(documents, some).count() == 0
    assert lexical_search.rank_documents(some.withColumnRenamed("query_id", "doc_id"), items).count() == 0


# Web archives -----------------------------------------------------------------
PAGES = [(1, "http://a/é x", "x" * 120), (2, "http://b", "x" * 120), (3, None, None), (4, "", "short"), (5, "http://c", "short"),
         (6, "http://d", "line\r\n\r\nWARC/1.1\r\n" * 30), (7, "http://e", "ñ" * 50), (8, "http://f", "ñ" * 50), (9, "http://g", "y" * 99),
         (10, "http://h", "y" * 99), (11, "http://i", "".join(map(chr, random.Random(1).choices(range(32, 900), k=50_000))))]


@pytest.mark.parametrize("range_bytes", [97, 1 << 26])
def test_archives_return_every_page(spark, tmp_path, range_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("payload", F.col("html").cast("binary"))
    files = web_archive.write_archives(pages.repartition(2), str(tmp_path), date="2020-01-22T00:00:00Z")
    found = {row["page_id"]: row for row in web_archive.read_archives(files, range_bytes).collect()}
    assert sorted(found) == [page_id for page_id, _, _ in PAGES]
    firsts = {2: 1, 8: 7}
    for page_id, _, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", firsts[page_id]) if page_id in firsts else ("response", None))
        assert row["payload"] == (None if page_id in firsts else payload)
    assert found[1]["url"] == "http://a/%C3%A9%20x" and found[3]["url"] is None and found[1]["date"] == "2020-01-22T00:00:00Z"


def test_archives_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path))).count() == 0


def test_each_record_belongs_to_the_range_it_starts_in():
    # Made up for the test: other members, stray magic bytes and a cut last record.
    record = lambda text: gzip.compress(f"WARC/1.0\r\nContent-Length: {len(text)}\r\n\r\n{text}".encode())
    parts = [record("one"), gzip.compress(b"no record"), b"\x1f\x8b\x08 stray", record("two" * 900), record("three"), record("four")[:-9]]
    data = b"".join(parts)
    starts = [sum(map(len, parts[:i])) for i in (0, 3, 4)]
    for size in (1, 7, 50, len(data)):
        found = [position for start in range(0, len(data), size)
                 for position, _ in web_archive.records_within(io.BytesIO(data), start, min(start + size, len(data)))]
        assert found == starts
