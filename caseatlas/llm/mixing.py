"""Mix document sources to target weights by a low-discrepancy schedule.

Sources share the total size by weight, none beyond a number of passes over its own text.
Each source's documents are shuffled into one stream of words, cut into blocks of equal
size. Van der Corput points, mapped through the cumulative targets, name the source of every
slot, and the slots of a source take its blocks in order, so that any stretch of the
mix is close to the target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseatlas.llm.ranks import running_total
from caseatlas.session import stored

WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5, 2, 1)
PASSES = 3
BLOCK_WORDS = 1024
# Turns that one task lists at once.
TURNS_AT_ONCE = 10_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    ``weights`` repeat over the sources in code point order, null last. All sizes are shared
    by weight; a share above ``passes`` times the source's size stops there, and the
    excess is shared among the rest until none is above.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    # With the smallest size for its weight first, all sources before the first that stays
    # below its bound are at theirs, and that one's share a weight holds for all after it.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("source_size").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(Window.partitionBy()) - passes * before) / F.sum("weight").over(
        rising.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", share)
    level = F.first(F.when(F.col("share") * F.col("weight") <= passes * F.col("source_size"), F.col("share")),
                    ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("source", "source_size", F.coalesce(
        level * F.col("weight"), (passes * F.col("source_size")).cast("double")).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, turn, slot): the slot of the mix that each source's turn-th block takes.

    A source gets as many slots as its target holds blocks. Slot k belongs to the source
    in whose part of the cumulative slots the k-th van der Corput point (k with its bits in
    reverse) falls; points past the end are skipped, so slots are in order but have gaps.
    """
    wanted = targets.withColumn("turns", F.ceil(F.round("target") / block_words)).filter("turns > 0").withColumn(
        "start", F.sum("turns").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("turns"))
    slots = wanted.agg(F.sum("turns")).first()[0] or 1
    bits = max(1, int(slots - 1).bit_length())
    spans = wanted.select("source", F.col("start"), F.col("turns"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("turns") - 1, F.lit(TURNS_AT_ONCE).cast("long"))).alias("first")).repartition("source", "first")
    points = spans.select("source", F.explode(F.sequence(F.col("start") + F.col("first"), F.col("start") + F.least(
        F.col("first") + TURNS_AT_ONCE, "turns") - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    dealt = points.select("source", slot.alias("slot"))
    in_order = F.shiftleft("slot", 64 - bits).bitwiseXOR(F.lit(-1 << 63))
    return running_total(dealt, ["source"], [in_order], F.lit(1).cast("long"), "turn")


def place_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Add size (words), source_size, target and start, the document's place in its source's
    shuffled stream of words, to every row of ``documents``."""
    sized = documents.drop("size", "source_size", "target", "start").withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights, passes)
    order = [F.xxhash64("doc_id", F.lit("shuffle")), F.col("doc_id"), F.crc32(F.col("text").cast("binary"))]
    placed = running_total(sized, ["source"], order, F.col("size"), "start")
    match = F.col("d.source").eqNullSafe(F.col("t.source"))
    return placed.alias("d").join(targets.alias("t"), match).select("d.*", "t.source_size", "t.target")


def mix_blocks(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, piece by piece: one row for the words [from_word, to_word) that slot ``slot``
    takes of a placed document, with the document's columns.

    A source's stream repeats until its target is reached; only its last block is cut short.
    """
    targets = placed.select("source", "target").distinct()
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    end = F.least(begin + F.col("size"), F.round("target").cast("long"))
    pieces = (placed.filter("size > 0 and round(target) > start")
              .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
                  (F.round("target").cast("long") - 1 - F.col("start")) / F.col("source_size")))))
              .withColumn("begin", begin).withColumn("end", end)
              .withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))))
    match = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.turn") == F.col("s.turn"))
    return pieces.alias("p").join(schedule(targets, block_words).alias("s"), match).select(
        "p.*", "s.slot", (F.greatest("p.begin", F.col("p.turn") * block_words) - F.col("p.begin")).alias("from_word"),
        (F.least("p.end", (F.col("p.turn") + 1) * block_words) - F.col("p.begin")).alias("to_word")).drop("begin", "end", "turn")


def taken_words(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source): doc_id, size, source_size, target,
    taken, the words of it that the mix takes, repeats counted, and first_slot, where the mix
    first takes it (null: never).

    Null and blank texts have size 0 and are never taken; a null source is a source of its
    own. Rows that repeat a doc_id are separate documents. The shuffle depends on the
    doc_id alone, so reruns agree.
    """
    kept = stored(place_documents(documents.select("doc_id", "text", "source"), weights, passes).drop("text"), "placed")
    whole = ["doc_id", "source", "start", "size", "source_size", "target"]
    taken = mix_blocks(kept, block_words).groupBy(whole).agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.min("slot").alias("first_slot"))
    match = [F.col(f"k.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("source", "start", "size")]
    return kept.alias("k").join(taken.alias("t"), match, "left").select(
        *(f"k.{c}" for c in ("doc_id", "size", "source_size", "target")), F.coalesce("t.taken", F.lit(0)).alias("taken"), "t.first_slot")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``documents`` as the mix takes them, whole and in its order: once for every
    pass in which a block takes the document's first word. Null and blank texts are left out; a
    null source is a source of its own, and repeated rows are separate documents. All other
    columns stay as they are, whatever their names."""
    others = [c for c in documents.columns if c not in ("doc_id", "text", "source")]
    packed = documents.select("doc_id", "text", "source", F.struct(*([F.col(f"`{c}`") for c in others] or [F.lit(0)])).alias("others"))
    placed = stored(place_documents(packed, weights, passes), "placed")
    first = mix_blocks(placed.drop("text", "others"), block_words).filter("from_word = 0")
    match = [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("source", "start", "size")]
    ordered = placed.alias("d").join(first.alias("m"), match).select("d.*", "m.slot").repartitionByRange(
        "slot", "start").sortWithinPartitions("slot", "start")
    return ordered.select(*(F.col(f"others.`{c}`") if c in others else F.col(c) for c in documents.columns))
