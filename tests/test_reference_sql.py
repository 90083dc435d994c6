"""Compare queries with their reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from caseatlas.plans import queries
from caseatlas.plans.sql import reference_sql

SQL = reference_sql()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(medium_folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(medium_folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, medium_folder, name):
    expected = duck.execute(SQL[name])
    columns = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got_df = getattr(queries, name)(spark, medium_folder)
    assert got_df.columns == columns
    got = _rows(got_df.collect())
    assert got == want
