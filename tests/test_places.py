"""Points in shapes and approximate names, by worked rows and plain comparisons of everything with everything.

All shapes, names and codes below are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from caseatlas.operators import location, matching
from caseatlas.plans import places

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]
SHAPES = [
    (1, "01001", "COUNTY", {"type": "Polygon", "coordinates": [SQUARE, HOLE]}),
    (2, "01003", "COUNTY", {"type": "MultiPolygon", "coordinates": [[[[4, 0], [8, 0], [8, 4], [4, 4]]], [[[10, 10], [12.5, 10], [12.5, 11], [10, 11], [10, 10]]]]}),
    (3, "01003", "COUNTY", {"type": "Polygon", "coordinates": [[[-1, -1], [-2, -1], [-2, -2], [-1, -1]]]}),
    # A ring that crosses itself: two triangles that meet at (22, 2).
    (4, "01005", "COUNTY", {"type": "Polygon", "coordinates": [[[20, 0], [24, 4], [24, 0], [20, 4], [20, 0]]]}),
    (5, "01007", "CBSA", {"type": "Polygon", "coordinates": [SQUARE]}),
    (6, "01009", "COUNTY", None),
    (7, None, "COUNTY", {"type": "Polygon", "coordinates": [SQUARE]}),
]


def test_hospitals_in_their_county(spark):
    hospitals = [
        (1, " 0.5", "0.5 ", "01001", "inside", ["01001"]),
        (2, "2", "2", "01001", "outside", []),                    # in the hole
        (3, "1", "2", "01001", "inside", ["01001"]),              # on the hole's border
        (4, "4", "2", "01003", "inside", ["01001", "01003"]),     # on a shared border
        (5, "5", "1", "01001", "outside", ["01003"]),
        (6, "12.25", "10.5", "01003", "inside", ["01003"]),       # second part, a cell further on
        (7, "-1.75", "-1.5", "01003", "inside", ["01003"]),       # second shape of the same code
        (8, "21", "2", "01005", "inside", ["01005"]), (9, "22", "3.5", "01005", "outside", []),
        (10, "22", "2", "01005", "inside", ["01005"]),
        (11, "x", "1", "01001", "no_position", []), (12, "inf", "1", "01001", "no_position", []), (13, None, "1", None, "no_position", []),
        (14, "0.5", "0.5", "01007", "no_shape", ["01001"]), (15, "0.5", "0.5", "", "no_shape", ["01001"]),
        (16, "0.5", "0.5", None, "no_shape", ["01001"]), (17, "0.5", "0.5", "01009", "outside", ["01001"]),
        (18, "1e300", "-1e300", "01001", "outside", []),
    ]
    rows = spark.createDataFrame([(i, "H", x, y, fips) for i, x, y, fips, _, _ in hospitals],
                                 "objectid long, hospital_name string, x string, y string, fips string")
    shapes = spark.createDataFrame([(n, geoid, use, geometry and json.dumps(geometry)) for n, geoid, use, geometry in SHAPES],
                                   "line_no long, geoid string, use string, geometry string")
    found = {r["objectid"]: (r["status"], r["found_in"]) for r in location.hospital_locations(rows, shapes).collect()}
    assert found == {i: (status, found_in) for i, _, _, _, status, found_in in hospitals}


def encloses(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def test_points_in_random_shapes(spark):
    rng = random.Random(5)
    ring = lambda: [[rng.uniform(-3, 3), rng.uniform(-3, 3)] for _ in range(rng.randint(3, 12))]
    polygons = {f"{i:05}": [ring() for _ in range(rng.randint(1, 3))] for i in range(25)}
    points = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(200)]
    shapes = spark.createDataFrame([(i, geoid, json.dumps({"type": "Polygon", "coordinates": rings})) for i, (geoid, rings) in enumerate(polygons.items())],
                                   "line_no long, geoid string, geometry string")
    found = location.shapes_around(spark.createDataFrame(points, "x double, y double"), location.polygon_edges(shapes))
    expected = {(x, y): [geoid for geoid, (outline, *holes) in polygons.items()
                         if encloses(outline, x, y) and not any(encloses(hole, x, y) for hole in holes)] for x, y in points}
    assert {(r["x"], r["y"]): r["found_in"] for r in found.collect()} == {point: ids for point, ids in expected.items() if ids}


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("min_score", [0.6, 0.75, 1.0])
def test_similar_names_equal_a_full_comparison(spark, min_score):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abno ", k=rng.randint(1, 12))).strip() for _ in range(60)]

    def edited(name):
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            letters[rng.randint(0, len(letters)):][:1] = rng.choice(["", "a", "nn"])
            letters.insert(rng.randint(0, len(letters)), rng.choice("abno"))
        return "".join(letters)

    left = {(str(rng.randint(0, 1)), edited(rng.choice(stems))) for _ in range(150)} | {("0", ""), ("1", "ananananan")}
    right = {(str(i % 2), stem) for i, stem in enumerate(stems)} | {("0", ""), ("1", "nanananana")}
    found = matching.similar_names(*(spark.createDataFrame(sorted(side), "area string, name string") for side in (left, right)), min_score)
    score = lambda a, b: 1 - distance(a, b) / max(len(a), len(b), 1)
    assert {(r["area"], r["name"], r["other"]): r["score"] for r in found.collect()} == {
        (area, a, b): score(a, b) for area, a in left for other, b in right if area == other and a and b and score(a, b) >= min_score}


def test_suggested_codes(spark):
    census = [("Ávila", "Orange County", 59, "06059"), ("avila", "Orangé  Parish", 60, "06060"), ("Avila", "Grange County", 61, "06061"),
              ("Avila", "Avila", 0, "06000"), ("Other", "Orange County", 1, "07001"), ("Avila", "County", 2, "06002")]
    asked = [("daily", " AVILA ", "orange"), ("daily", "Avila", "Unassigned"), ("series", None, None), ("series", "Avila", "county"),
             ("daily", " AVILA ", "orange")]
    found = matching.code_suggestions(spark.createDataFrame(asked, "source string, state string, county string"),
                                      spark.createDataFrame(census, "state string, county string, county_num int, fips string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("daily", " AVILA ", "orange", 1, "06059", "Orange County", 1.0), ("daily", " AVILA ", "orange", 2, "06060", "Orangé  Parish", 1.0),
        ("daily", " AVILA ", "orange", 3, "06061", "Grange County", 1 - 1 / 6), ("daily", "Avila", "Unassigned", None, None, None, None),
        ("series", "", "", None, None, None, None), ("series", "Avila", "county", 1, "06002", "County", 1.0)], key=str)


def test_location_and_suggestions_over_the_tables(spark, small_folder):
    checked = places.hospital_location_check(spark, small_folder)
    assert checked.count() == spark.read.parquet(f"{small_folder}/hospitals.parquet").count()
    suggested = places.place_code_suggestions(spark, small_folder)
    assert suggested.filter("fips is not null and score < 0.75").count() == 0
    assert suggested.groupBy("source", "state", "county", "fips").count().filter(F.col("count") > 1).count() == 0
