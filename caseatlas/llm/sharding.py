"""Shards by jump consistent hashing, with gapless positions, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from caseatlas.llm.ranks import ROWS_PER_BIN, running_total


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of a key among ``shards``.

    From shard b the key jumps to (b + 1) / r, with r in (0, 1] drawn from the key and b,
    until the next jump passes the last shard. One more shard therefore only takes keys
    over; no key moves between the shards there were.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        further = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards).cast("long"))
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def stored_place() -> tuple[Column, Column]:
    """Where a row read from files lies: a stretch of ``ROWS_PER_BIN`` rows of a file, and its number in the file."""
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # Numbers in file names have leading zeros up to a certain length.
    return F.struct(F.length(path), path, F.floor(row / ROWS_PER_BIN)), row


def lies_in_files(documents: DataFrame) -> bool:
    """Whether :func:`stored_place` is known for ``documents``."""
    try:
        return bool(documents.select(*stored_place()).columns)
    except AnalysisException:
        return False


def shard_documents(documents: DataFrame, shards: int = 16, keep_order: bool = False) -> DataFrame:
    """Add shard, slot and grown_shard (with one more shard) to every row of ``documents``.

    The shard depends on doc_id and ``shards`` alone, so rows that repeat a doc_id share a
    shard, and rows without one share the shard of a null. ``slot`` numbers each shard's
    rows from 0 without gaps, ordered by a hash of the doc_id and the text; equal rows take
    neighbouring slots. With ``keep_order``, slots follow the order of the rows in the Parquet files
    they were read from, in order of name; rows that come from elsewhere are ordered as without. Null and empty texts are
    rows like any other. Columns named like the added ones are replaced.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long"))
    added = {"shard": jump_shard(key, shards), "grown_shard": jump_shard(key, shards + 1)}
    if keep_order and lies_in_files(documents):
        stretch, row = stored_place()
        kept = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in (*added, "slot")))
        placed = documents.select(kept.alias("row"), stretch.alias("stretch"), row.alias("number"), *(c.alias(name) for name, c in added.items()))
        return running_total(placed, ["shard"], [F.col("number")], F.lit(1).cast("long"), "slot", F.col("stretch")).select(
            "row.*", *added, "slot")
    placed = documents.drop("slot").withColumns(added)
    order = [F.xxhash64(key, F.col("text")), F.col("doc_id"), F.crc32(F.col("text").cast("binary"))]
    return running_total(placed, ["shard"], order, F.lit(1).cast("long"), "slot")
