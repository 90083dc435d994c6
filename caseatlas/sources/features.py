"""GeoJSON feature rows: area shapes and earlier exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

OUTLINE_USE = "STATE_OUTLINE"


def area_shape_rows(shapes: DataFrame) -> DataFrame:
    """One row per feature with its ``GEOID``, ``USE``, ``NAME`` and geometry JSON.

    ``is_outline`` is true exactly when ``USE`` is ``STATE_OUTLINE``; a
    feature without ``USE`` is an area shape.  ``feature`` keeps the
    original text so that outlines can be written back unchanged.
    """
    feature = F.col("feature")
    use = F.get_json_object(feature, "$.properties.USE")
    return shapes.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.get_json_object(feature, "$.properties.GEOID").alias("geoid"),
        use.alias("use"),
        F.get_json_object(feature, "$.properties.NAME").alias("name"),
        F.get_json_object(feature, "$.geometry").alias("geometry"),
        F.coalesce(use == OUTLINE_USE, F.lit(False)).alias("is_outline"),
        feature.alias("feature"),
    )


def split_outlines(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(area shapes, state outlines) of parsed shape rows."""
    return shapes.filter(~F.col("is_outline")), shapes.filter(F.col("is_outline"))


def unknown_outlines(rows: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State outlines among ``rows`` (source, line_no, feature) whose GEOID is missing or no
    ``state_code``, compared as text; every row is judged alone."""
    feature = F.try_parse_json("feature")
    field = lambda name: F.try_variant_get(feature, f"$.properties.{name}", "string")
    outlines = rows.select("source", "line_no", field("GEOID").alias("geoid"), field("NAME").alias("name"),
                           field("USE").alias("_use")).filter("_use = 'STATE_OUTLINE'").drop("_use")
    return outlines.join(state_codes.select(F.col("state_code").alias("geoid")), "geoid", "left_anti").select(
        "source", "line_no", "geoid", "name")
