"""Whiten vectors by the covariance of the distinct ones.

Equal vectors are grouped first, so each is fitted and transformed once however often it
occurs; a fit weighs it by one or by its number of copies. Tasks multiply centred blocks of
vectors, the products are added up, and the components come from the one small matrix left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseatlas.llm.hot_keys import join_groups
from caseatlas.session import stored

_HALF = np.int64(32)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: (x - sums / size) @ directions has unit covariance.

    ``size`` is the weight of all fitted vectors and ``sums`` their exact weighted sum;
    ``shares`` is the part of the total variance that each column of ``directions`` holds.
    """

    size: int
    sums: tuple[int, ...]
    shares: tuple[float, ...]
    directions: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.size for total in self.sums])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """The stored (vector, members) of ``rows``: each distinct vector with its number of rows."""
    return stored(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("members")), "distinct-vectors")


def _sums(distinct: DataFrame, weight: str) -> tuple[int, tuple[int, ...]]:
    """The weight of all vectors and their weighted sum, exact at any size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, high, low = 0, 0, 0
        for batch in batches:
            weights = batch.column(1).to_numpy()
            vectors = _matrix(batch.column(0))
            size += int(weights.sum())
            # Halves of 32 bits, so that no sum of a task leaves 64 bits.
            high = high + weights @ (vectors >> _HALF)
            low = low + weights @ (vectors & np.int64(0xFFFFFFFF))
        if size:
            totals = [size, *((int(h) << 32) + int(l) for h, l in zip(high, low))]
            yield pa.record_batch({"place": pa.array(range(len(totals)), pa.int32()),
                                   "total": pa.array(map(Decimal, totals), pa.decimal128(38, 0))})

    parts = distinct.select("vector", F.expr(weight).cast("long")).mapInArrow(add, "place int, total decimal(38, 0)")
    size, *sums = (int(row["total"]) for row in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    return size, tuple(sums)


def weighted_products(vectors: DataFrame, column: str, weight: str, centre: np.ndarray) -> np.ndarray:
    """The sum of w (x - centre)(x - centre)' over all rows, x being their ``column`` and w their ``weight``.

    Every task returns one row per dimension; those are added up per dimension in rising
    order, so the result does not depend on the order in which tasks end.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - centre
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.record_batch({"place": pa.array(range(len(centre)), pa.int32()), "products": pa.array(list(total))})

    def add(table: pa.Table) -> pa.Table:
        rows = np.sort(_matrix(table["products"].combine_chunks()), axis=0)
        return pa.table({"place": table["place"][:1], "products": pa.array([rows.sum(axis=0)])})

    schema = "place int, products array<double>"
    parts = vectors.select(column, F.expr(weight).cast("double")).mapInArrow(multiply, schema)
    rows = parts.groupBy("place").applyInArrow(add, schema).orderBy("place").collect()
    return np.array([row["products"] for row in rows]).reshape(len(centre), len(centre))


def fit_whitening(distinct: DataFrame, components: int | None = None, by_copies: bool = False) -> Whitening:
    """Fit to the stored rows (vector, members) of one length; components without variance are left out.

    With ``by_copies`` a vector weighs as much as it has copies, else one. Only a table of the
    vectors' length squared reaches the driver.
    """
    weight = "members" if by_copies else "1"
    size, sums = _sums(distinct, weight)
    mean = np.array([total / size for total in sums])
    covariance = weighted_products(distinct, "vector", weight, mean) / size
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = int((values > values[:1] * len(values) * np.finfo(float).eps).sum())
    keep = slice(0, found if components is None else min(found, components))
    return Whitening(size, sums, tuple(float(v) for v in values[keep] / np.trace(covariance)),
                     vectors[:, keep] / np.sqrt(values[keep]))


def whiten(rows: DataFrame, components: int | None = None,
           by_copies: bool = False) -> tuple[DataFrame, Whitening | None, float | None]:
    """Whiten ``rows``, which hold ``vector``, an array of whole numbers.

    Returns the rows with ``whitened``, one number per component by falling variance; the fit; and
    the largest absolute difference between the whitened vectors' covariance and the
    identity. Vectors that are null or hold a null take no part; of vectors of several
    lengths only those of the most frequent one do (the longest of equally frequent). Rows that
    repeat an id stay apart. Without rows there is no fit; where all vectors are equal there are no
    components, and ``whitened`` is empty. A column ``whitened`` of the input is replaced.
    """
    usable = rows.drop("whitened").filter("vector is not null and not exists(vector, x -> x is null)").withColumn(
        "vector", F.col("vector").cast("array<long>"))
    distinct = distinct_vectors(usable.select("vector"))
    sizes = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("members").alias("members"))
    most = sizes.orderBy(F.desc("members"), F.desc("length")).first()
    if most is None or not most["length"]:
        return usable.limit(0).withColumn("whitened", F.array().cast("array<double>")), None, None
    distinct = distinct.filter(F.size("vector") == most["length"])
    fit = fit_whitening(distinct, components, by_copies)
    mean, directions = fit.mean, fit.directions

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(0)) - mean) @ directions
            yield pa.record_batch([*batch.columns, pa.array(list(values), pa.list_(pa.float64()))], ["vector", "members", "whitened"])

    white = stored(distinct.mapInArrow(transform, "vector array<long>, members long, whitened array<double>"), "whitened")
    found = directions.shape[1]
    error = 0.0
    if found:
        covariance = weighted_products(white, "whitened", "members" if by_copies else "1", np.zeros(found)) / fit.size
        error = float(np.abs(covariance - np.eye(found)).max())
    packed = usable.select(F.struct("*").alias("row"), "vector")
    joined = join_groups(packed, white, "vector", most["members"], F.xxhash64("row"))
    return joined.select("row.*", "whitened"), fit, error
