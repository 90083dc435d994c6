"""One function per job over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseatlas.llm.decontamination import find_benchmark_passages
from caseatlas.llm.language_model import score_texts, train
from caseatlas.llm.lexical_search import rank_documents
from caseatlas.llm.license_scan import scan_licenses
from caseatlas.llm.mixing import taken_words
from caseatlas.llm.near_duplicates import near_duplicate_groups
from caseatlas.llm.quality import score_quality, train_quality
from caseatlas.llm.secret_scan import KINDS, scan_secrets
from caseatlas.llm.sharding import shard_documents
from caseatlas.llm.top_k import top_k
from caseatlas.llm.toxicity import score_toxicity
from caseatlas.llm.web_archive import read_archives, write_archives
from caseatlas.llm.whitening import whiten
from caseatlas.session import fresh_folder, remove_at_exit
from caseatlas.sources.raw import read_raw


def held_out(folds: int) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by a checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_documents(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(doc_id, text, label) of the labelled documents that may be learned from."""
    labels = read_raw(spark, folder, "labels").filter(~held_out(5)).select("doc_id", F.col(label).alias("label"))
    return read_raw(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    scanned = scan_secrets(read_raw(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return scanned.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                          F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from four fifths of the labels."""
    model = train_quality(labelled_documents(spark, folder, "quality"))
    scores = score_quality(read_raw(spark, folder, "documents"), model)
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passage")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingle sets overlap by 85 % or more; the smallest
    doc_id of each group is kept."""
    groups = near_duplicate_groups(read_raw(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by its nearest examples among four fifths of the labels."""
    scores = score_toxicity(read_raw(spark, folder, "documents"), labelled_documents(spark, folder, "toxic"))
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document's sentences show, with the sentences and their place."""
    return scan_licenses(read_raw(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding, in
    steps of 1/256 per component."""
    vectors = _vector_steps(spark, folder)
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    return taken_words(read_raw(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place and number of edits."""
    return find_benchmark_passages(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all texts with a model of three-word runs that learns from nine tenths of them."""
    documents = read_raw(spark, folder, "documents")
    scores = score_texts(documents, train(documents.filter(~held_out(10))))
    return scores.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards by their doc_id, with the shard each takes among 17."""
    documents = read_raw(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(documents).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", F.col("slot").cast("long"), "grown_shard")


def _vector_steps(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, vector) of the embeddings without null or non-finite entries, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return read_raw(spark, folder, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct ones, with unit variance.

    ``deviation`` is the squared distance from the mean, in whole numbers: times n squared.
    """
    rows, fit, error = whiten(_vector_steps(spark, folder), components=4)
    size, sums, shares = (fit.size, fit.sums, fit.shares) if fit else (0, (), ())
    # Whatever leaves 64 bits on the way would do so in the end.
    whole = lambda x: F.lit(x).try_cast("long")
    apart = F.zip_with("vector", F.array(*map(whole, sums)), lambda x, s: F.try_subtract(F.try_multiply(x, whole(size)), s))
    square = lambda total, x: F.try_add(total, F.try_multiply(x, x))
    return rows.select("vec_id", F.aggregate(apart, whole(0), square).alias("deviation"),
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(size).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the terms of each benchmark item."""
    items = read_raw(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return rank_documents(read_raw(spark, folder, "documents"), items).withColumnRenamed("query_id", "item_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and list the records read back from them."""
    pages = read_raw(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    archives = fresh_folder(spark, "web-archives")
    files = write_archives(pages, archives)
    remove_at_exit(spark, archives)
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
