"""The corpus pipeline over made-up documents with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ran sel tik vom zup".split()]


def test_stages_decide_and_keep_columns(spark, scratch):
    # Texts, insults and benchmark items are made up for the test.
    rng = random.Random(3)
    text = lambda n=80: " ".join(rng.choices(WORDS, k=n))
    items = [text(30) for _ in range(3)]
    plain = [text() for _ in range(300)]
    toxic = [text(30) + " grobnik " + text(30) for _ in range(60)]
    leaked = [text(20) + " " + items[0] + " " + text(20)]
    rows = [*plain, *toxic, *leaked, plain[0], plain[1] + " more", None, "", None]
    documents = [(k if t is not None else None, t, "en", "s%d" % (k % 2), 0, "kept") for k, t in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, target string"
    spark.createDataFrame(documents, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(300 <= k < 360)) for k in range(0, 360)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name)
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns[:len(before)] == before
    assert {*left["toxicity"]} == {*range(300), *range(360, 363), 364, None}
    assert len({*left["near_duplicates"]} & {0, 361}) == len({*left["near_duplicates"]} & {1, 362}) == 1
    assert {*range(2, 300), 360} <= {*left["near_duplicates"]}
    assert {*left["near_duplicates"]} - {*left["decontamination"]} == {360}
    assert len({*left["mixing"]}) > 150 and sorted(left["sharding"]) == sorted(left["mixing"])
    assert corpus_pipeline.run(spark, scratch).count() == len(left["sharding"])


CLASHING = "_row _bin _amount _before row bin key slot size start".split()


def test_shards_keep_the_mix(spark, scratch):
    # A small source that is taken three times, beside a large one.
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(WORDS, k=50)), "small" if k % 8 == 0 else "large") for k in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, documents, scratch), "mixed")
    order = [r["doc_id"] for r in mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    shards = {}
    for r in corpus_pipeline.assign_shards(spark, mixed, scratch).orderBy("shard", "slot").collect():
        shards.setdefault(r["shard"], []).append(r["doc_id"])
    of = {doc_id: shard for shard, ids in shards.items() for doc_id in ids}
    assert len(order) > len(set(order)) and shards == {shard: [i for i in order if of[i] == shard] for shard in shards}
    assert not any(a == b for ids in shards.values() for a, b in zip(ids, ids[1:]))


def test_stages_take_odd_tables(spark, scratch):
    # Columns named like internal ones, a very long text, and no rows at all.
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame([(k, 1, k % 2) for k in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, " ".join(WORDS[:30]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["one two", None, "", "word " * 200_000, *(f"text {k} of its own" for k in range(6))]
    rows = [(k, t, "en", None, 0, *CLASHING) for k, t in enumerate(texts)]
    for name, some in (("few", rows), ("none", [])):
        folder = f"{scratch}/{name}"
        documents = spark.createDataFrame(some, columns)
        documents.write.parquet(f"{folder}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{scratch}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        for stage_name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, documents, folder)
            assert result.columns == documents.columns, stage_name
            assert all(tuple(r[5:]) == tuple(CLASHING) for r in result.collect()), stage_name
        sharded = corpus_pipeline.assign_shards(spark, documents, folder).collect()
        assert len(sharded) == len(some) and all(r["_bin"] == "_bin" and r["_before"] == "_before" for r in sharded)
