"""County codes for place names, by approximate comparison within a state.

Two names whose edit distance is at most a quarter of the longer one share more than half
of their two-letter pieces.  So each name needs only its rarest pieces as join keys: names
that are similar enough meet in at least one of them, and most others never meet.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseatlas.operators.sizing import broadcast_if_small

MIN_SCORE = 0.75
_PLACE = ["source", "state", "county"]


def _accents() -> tuple[str, str]:
    """Letters with accents, and the same letters without."""
    letters = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
    plain = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    changed = [letter for letter in letters if plain[letter] != letter]
    return "".join(changed), "".join(plain[letter] for letter in changed)


def plain_name(name: Column) -> Column:
    """A name in lower case without accents, outer spaces and repeated spaces; NULL is empty."""
    text = F.translate(F.lower(F.coalesce(name, F.lit(""))), *_accents())
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), " +", " "))


def plain_county(name: Column) -> Column:
    """Like :func:`plain_name`, without the kind of county as last of several words."""
    return F.regexp_replace(plain_name(name), " (county|parish|borough)$", "")


def _pieces(name: Column) -> Column:
    """All pairs of neighbouring characters of a name with an edge at both ends, repeats numbered."""
    framed = F.concat(F.lit("\n"), name, F.lit("\n"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda p: p == pair)).cast("string")))


def _keys(names: DataFrame, order: DataFrame, min_score: float) -> DataFrame:
    """The rarest pieces of every (area, name), enough that a name as similar as ``min_score`` shares one.

    Of the n + 1 pieces of a name of n letters, a similar one shares at least
    1 + (2 * min_score - 1) * n; the pieces left over and one more are the keys.
    """
    pieces = names.withColumn("piece", F.explode(_pieces(F.col("name")))).join(order, ["area", "piece"], "left")
    rarest = Window.partitionBy("area", "name").orderBy(F.coalesce("uses", F.lit(0)), "piece")
    shared = F.ceil(1 + F.lit(2 * min_score - 1) * F.length("name") - 1e-9)
    return pieces.withColumn("place", F.row_number().over(rarest)).filter(
        F.col("place") <= F.length("name") + 2 - shared).select("area", "name", "piece")


def similar_names(left: DataFrame, right: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(area, name, other, score) of names in ``left`` and ``right`` (area, name) within an area that are similar.

    The score is 1 less the edit distance as a share of the longer name.  Empty names match
    nothing.  ``min_score`` must be above 0.5.
    """
    if not 0.5 < min_score <= 1:
        raise ValueError("min_score must be above 0.5 and at most 1")
    left, right = (side.filter("name <> ''").distinct() for side in (left, right))
    # Both sides put pieces in the same order: by how many names of the right side hold them.
    order = right.select("area", F.explode(_pieces(F.col("name"))).alias("piece")).groupBy("area", "piece").agg(
        F.count(F.lit(1)).alias("uses"))
    pairs = _keys(left, order, min_score).join(_keys(right, order, min_score).withColumnRenamed("name", "other"), ["area", "piece"]).select(
        "area", "name", "other").distinct()
    longer = F.greatest(F.length("name"), F.length("other"))
    return pairs.withColumn("score", 1 - F.levenshtein("name", "other") / longer).filter(F.col("score") >= min_score)


def code_suggestions(places: DataFrame, census: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Census counties whose name resembles that of a place (source, state, county), best first.

    Places without a suggestion are kept with NULLs.  State names must agree but for case,
    accents and spaces.
    """
    counties = census.filter(F.col("county_num") != 0).select(
        plain_name(F.col("state")).alias("area"), plain_county(F.col("county")).alias("other"), "fips",
        F.col("county").alias("census_county")).distinct()
    named = places.select(*(F.coalesce(c, F.lit("")).alias(c) for c in _PLACE)).distinct().withColumns(
        {"area": plain_name(F.col("state")), "name": plain_county(F.col("county"))})
    similar = similar_names(named.select("area", "name"), counties.select("area", F.col("other").alias("name")), min_score)
    found = similar.join(broadcast_if_small(counties), ["area", "other"])
    best = Window.partitionBy(*_PLACE).orderBy(F.desc("score"), "fips", "census_county")
    return named.join(found, ["area", "name"], "left").select(
        *_PLACE, F.when(F.col("fips").isNotNull(), F.row_number().over(best)).alias("rank"), "fips", "census_county", "score")
