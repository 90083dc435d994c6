"""Which shapes hold which points, by an equi-join over a grid of cells.

A polygon is offered to the points of the cells that its bounding box touches.  Its
edges are listed by the one-degree bands of latitude that they cross, so a point meets
only the edges beside it, however many corners the shape has.  Both lookups are joins on
whole keys; no point is compared with every shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from caseatlas.functions.parsing import FINITE_DECIMAL
from caseatlas.operators.sizing import broadcast_if_small

RING = "array<array<double>>"
POLYGON = ["geoid", "line_no", "part"]
# Degrees from an edge within which a point lies on it: below the precision of any map.
BORDER = 1e-10
# Cells of one degree; whatever lies further out shares the outermost ones.
FURTHEST = 1000


def cell(degrees: Column) -> Column:
    """The number of the one-degree cell or band that a coordinate falls in."""
    return F.floor(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), degrees))).cast("int")


def finite_number(text: Column) -> Column:
    """A finite number from text with spaces around it, else NULL."""
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(FINITE_DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def polygon_edges(shapes: DataFrame) -> DataFrame:
    """Edges of every ring of the shapes (geoid, line_no, geometry as GeoJSON text).

    ``part`` numbers a shape's polygons and ``ring`` a polygon's rings; ring 0 is its outline,
    the others are holes.  An open ring is closed.  Geometry of other kinds has no edges.
    """
    outline = F.from_json("geometry", "type string, coordinates string")
    coordinates = F.col("outline.coordinates")
    polygons = (F.when(F.col("outline.type") == "Polygon", F.array(F.from_json(coordinates, f"array<{RING}>")))
                .when(F.col("outline.type") == "MultiPolygon", F.from_json(coordinates, f"array<array<{RING}>>")))
    rings = (shapes.withColumn("outline", outline).select("geoid", "line_no", F.posexplode(polygons).alias("part", "rings"))
             .select(*POLYGON, F.posexplode("rings").alias("ring", "corners")).filter(F.size("corners") > 0))
    following = F.concat(F.slice("corners", 2, F.size("corners")), F.slice("corners", 1, 1))
    edges = rings.select(*POLYGON, "ring", F.inline(F.arrays_zip(F.col("corners").alias("a"), following.alias("b"))))
    return edges.select(*POLYGON, "ring", *(F.get(end, F.lit(i)).alias(f"{axis}{n}") for n, end in ((1, "a"), (2, "b"))
                                            for i, axis in enumerate("xy"))).dropna()


def _crosses(x: Column, y: Column) -> Column:
    """Whether the ray from the point towards growing x crosses the edge."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    at = x1 + (x2 - x1) * F.try_divide(y - y1, y2 - y1)
    return ((y1 > y) != (y2 > y)) & (x < at)


def _touches(x: Column, y: Column) -> Column:
    """Whether the point lies on the edge."""
    x1, y1 = F.col("x1"), F.col("y1")
    dx, dy = F.col("x2") - x1, F.col("y2") - y1
    along = F.coalesce(F.try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - x1 - along * dx, y - y1 - along * dy) <= BORDER


def shapes_around(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(x, y, found_in) for every distinct point (x, y) that lies in a shape: the shapes' geoids, ascending.

    A polygon holds the points that its outline encloses and none of its holes does, by the
    even-odd rule where a ring crosses itself, and those on any of its borders.
    """
    x, y = F.col("x"), F.col("y")
    boxes = edges.groupBy(*POLYGON).agg(*(f(c).alias(f"{c}_{name}") for c in ("x", "y") for name, f in (
        ("low", lambda c: F.min(F.least(f"{c}1", f"{c}2"))), ("high", lambda c: F.max(F.greatest(f"{c}1", f"{c}2"))))))
    span = lambda low, high: F.explode(F.sequence(cell(low), cell(high)))
    # A point a hair outside the box may still lie on its border.
    cells = boxes.withColumn("column", span(F.col("x_low") - BORDER, F.col("x_high") + BORDER)).withColumn(
        "band", span(F.col("y_low") - BORDER, F.col("y_high") + BORDER)).select(*POLYGON, "column", "band")
    beside = edges.withColumn("band", span(F.least("y1", "y2") - BORDER, F.greatest("y1", "y2") + BORDER))
    near = points.select("x", "y").distinct().select("x", "y", cell(x).alias("column"), cell(y).alias("band")).join(
        broadcast_if_small(cells), ["column", "band"])
    rings = near.join(broadcast_if_small(beside), [*POLYGON, "band"]).groupBy("x", "y", *POLYGON, "ring").agg(
        (F.count_if(_crosses(x, y)) % 2 == 1).alias("encloses"), F.max(_touches(x, y)).alias("touches"))
    outline, hole = (F.coalesce(F.max(F.col("encloses") & of), F.lit(False)) for of in (F.col("ring") == 0, F.col("ring") > 0))
    held = rings.groupBy("x", "y", *POLYGON).agg((F.max("touches") | (outline & ~hole)).alias("holds")).filter("holds")
    return held.groupBy("x", "y").agg(F.array_sort(F.collect_set("geoid")).alias("found_in"))


def hospital_locations(hospitals: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every hospital with the counties that its position lies in, and whether its own is among them.

    ``status`` is ``no_position`` without two finite coordinates, ``inside``, ``no_shape`` when the
    recorded county has no shape, or ``outside``.  Codes are compared as text.
    """
    counties = shapes.filter((F.col("use") == "COUNTY") & F.col("geoid").isNotNull())
    placed = hospitals.select("objectid", "hospital_name", "fips", finite_number(F.col("x")).alias("x"),
                              finite_number(F.col("y")).alias("y"))
    found = shapes_around(placed.filter("x is not null and y is not null"), polygon_edges(counties))
    drawn = broadcast_if_small(counties.select(F.col("geoid").alias("fips"), F.lit(True).alias("drawn")).distinct())
    found_in = F.coalesce("found_in", F.array().cast("array<string>"))
    status = (F.when(F.col("x").isNull() | F.col("y").isNull(), "no_position")
              .when(F.array_contains(found_in, F.col("fips")), "inside")
              .when(F.col("drawn").isNull(), "no_shape").otherwise("outside"))
    return placed.join(found, ["x", "y"], "left").join(drawn, "fips", "left").select(
        "objectid", "hospital_name", "fips", status.alias("status"), found_in.alias("found_in"))
