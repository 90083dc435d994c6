"""Prepare a folder's ``documents`` for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, documents, folder) and returns what is left of the documents; the
last adds their shards. Decisions hold for rows with the same doc_id and text, so nulls
and repeated rows are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseatlas.llm.decontamination import find_benchmark_passages
from caseatlas.llm.mixing import mixed_documents
from caseatlas.llm.near_duplicates import near_duplicate_groups
from caseatlas.llm.queries import labelled_documents
from caseatlas.llm.sharding import shard_documents
from caseatlas.llm.toxicity import score_toxicity
from caseatlas.session import stored
from caseatlas.sources.raw import read_raw

def _key(table: str = "") -> Column:
    return F.xxhash64(F.col(f"{table}doc_id"), F.col(f"{table}text"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(_key().alias("doc_id"), "text")


def _without(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """``documents`` less the rows that ``rows`` (doc_id) names by their key."""
    return documents.alias("d").join(rows.select("doc_id").distinct().alias("r"), _key("d.") == F.col("r.doc_id"), "left_anti")


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more; the folder's labels are learned from.

    Null and empty texts have no toxic words and stay; repeated rows go or stay together."""
    scores = score_toxicity(_keyed(documents), labelled_documents(spark, folder, "toxic"))
    return _without(documents, scores.filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles; blank texts all stay,
    rows that repeat both doc_id and text stay once."""
    groups = near_duplicate_groups(_keyed(documents))
    kept = _without(documents, groups.filter("doc_id <> component_id"))
    return kept.select(F.struct("*").alias("row"), _key().alias("key")).dropDuplicates(["key"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's benchmark items.

    Null and empty texts hold none and stay; repeated rows go or stay together."""
    return _without(documents, find_benchmark_passages(_keyed(documents), read_raw(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take documents in the order and as often as the mix of their sources wants them."""
    return mixed_documents(documents)


def assign_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, its position there, and its shard if there were one more.

    Positions keep the order of the mix, in which the documents are stored, so every shard is
    mixed like the whole and the repeats of a document stay apart."""
    return shard_documents(documents, keep_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next."""
    documents = read_raw(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
