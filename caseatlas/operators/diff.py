"""Comparison of two exports of area features.

Features are matched on ``properties.id`` (or ``properties.GEOID`` when
there is no id).  When one side repeats a key, its feature with the largest
``line_no`` is the match.  Property values are compared as JSON values
through ``variant``, so ``1`` equals ``1.0`` and object key order does not
matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HISTORY_SUFFIX = "_history"
DATE_HISTORY = "date_history"

# A JSON text with its quotes, and a number like 12.0 between separators.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WHOLE = r"(?<=[\[,:])(-?\d+)\.0+(?=[,\]}])"


def _comparable(x: Column) -> Column:
    """Text that is equal for equal JSON values.

    A number counts by its exact value (``1``, ``1.0`` and ``1e0`` agree, long
    integers differ in their last digit), also within arrays and objects.
    """
    numeric = F.schema_of_variant(x).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    double, exact = F.try_variant_get(x, "$", "double"), F.try_variant_get(x, "$", "decimal(38,12)")
    as_number = F.when(exact.cast("double") == double, exact.cast("string")).otherwise(double.cast("string"))
    # A whole number within a list or object may be written with a fraction of zeros; texts stay as they are.
    plain = F.regexp_replace(F.to_json(x), f"({_TEXT})|{_WHOLE}", "$1$2")
    return F.when(numeric, F.concat(F.lit("#"), as_number)).otherwise(plain)


def feature_rows(published: DataFrame, export_name: str) -> DataFrame:
    """``line_no, key, props`` of one export; ``props`` maps names to comparable
    JSON text (see :func:`_comparable`).  A feature that is no valid JSON, or
    repeats a key, has neither key nor properties."""
    v = F.try_parse_json(F.col("feature"))
    key = F.coalesce(F.try_variant_get(v, "$.properties.id", "string"),
                     F.try_variant_get(v, "$.properties.GEOID", "string"))
    props = F.try_variant_get(v, "$.properties", "map<string,variant>")
    return (published.filter(F.col("export_name") == export_name)
            .select(F.col("line_no").cast("bigint").alias("line_no"), key.alias("key"),
                    F.transform_values(props, lambda k, x: _comparable(x)).alias("props")))


def default_sides(published: DataFrame) -> tuple[str, str]:
    """The earliest and the latest export names."""
    row = published.agg(F.min("export_name").alias("a"), F.max("export_name").alias("b")).first()
    return row["a"], row["b"]


def _last_per_key(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.max("line_no").alias("match_line_no"),
                                F.max_by("props", "line_no").alias("match_props")))


def key_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per feature of either side: keyless, only on its side, or matched."""
    def side(rows, other, name):
        joined = rows.join(_last_per_key(other).drop("match_props"), "key", "left")
        status = (F.when(F.col("key").isNull(), F.lit("keyless"))
                  .when(F.col("match_line_no").isNull(), F.lit("only_here"))
                  .otherwise(F.lit("matched")))
        return joined.select(F.lit(name).alias("side"), "line_no", "key", status.alias("status"),
                             "match_line_no")
    return side(left, right, "left").unionByName(side(right, left, "right"))


def property_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Missing and changed properties of each matched left feature.

    A left property the match lacks is ``missing_from_right`` unless it is
    ``date_history`` or an empty ``*_history``; one on both sides with other
    values is ``changed`` unless it is a ``*_history``; a right property the
    left lacks is ``missing_from_left`` unless it is ``date_history``.
    """
    pairs = left.filter(F.col("key").isNotNull()).join(_last_per_key(right), "key")
    names = F.array_union(F.map_keys("props"), F.map_keys("match_props"))
    exploded = pairs.select("line_no", "key", "props", "match_props", F.explode(names).alias("property"))
    p = F.col("property")
    in_left, in_right = F.map_contains_key("props", p), F.map_contains_key("match_props", p)
    lv, rv = F.element_at("props", p), F.element_at("match_props", p)
    history = p.endswith(HISTORY_SUFFIX)
    kind = (F.when(in_left & ~in_right & (p != DATE_HISTORY) & ~(history & (lv == "[]")),
                   F.lit("missing_from_right"))
            .when(in_left & in_right & ~history & ~lv.eqNullSafe(rv), F.lit("changed"))
            .when(~in_left & in_right & (p != DATE_HISTORY), F.lit("missing_from_left")))
    return (exploded.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("line_no", "key", "property", "kind"))


def diff_summary(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keyless and one-sided counts per side, and matched left features that differ or not.

    Both sides are stacked and counted in one aggregate.
    """
    keys = key_diff(left, right)
    findings = property_diff(left, right).select("line_no").distinct().withColumn("_diff", F.lit(True))
    lefts = keys.filter(F.col("side") == "left").join(findings, "line_no", "left")
    rights = keys.filter(F.col("side") == "right").withColumn("_diff", F.lit(None).cast("boolean"))
    both = lefts.unionByName(rights)
    is_left, is_right = F.col("side") == "left", F.col("side") == "right"
    status, differs = F.col("status"), F.coalesce(F.col("_diff"), F.lit(False))
    counts = both.agg(
        F.count_if(is_left & (status == "keyless")).alias("left_keyless"),
        F.count_if(is_right & (status == "keyless")).alias("right_keyless"),
        F.count_if(is_left & (status == "only_here")).alias("left_only"),
        F.count_if(is_right & (status == "only_here")).alias("right_only"),
        F.count_if(is_left & (status == "matched") & differs).alias("different"),
        F.count_if(is_left & (status == "matched") & ~differs).alias("equal"))
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in counts.columns])


def diff_report(left: DataFrame, right: DataFrame) -> DataFrame:
    """Feature-level findings (keyless, only_here) and left property differences."""
    keys = key_diff(left, right).filter(F.col("status") != "matched").select(
        "side", "line_no", "key", F.col("status").alias("kind"), F.lit(None).cast("string").alias("property"))
    props = property_diff(left, right).select(F.lit("left").alias("side"), "line_no", "key", "kind", "property")
    return keys.unionByName(props)
