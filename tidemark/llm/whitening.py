"""Whitening of embeddings with an exact covariance from variances alone.

The variance of a sum of two dimensions holds their covariance: it is
(var(a + b) - var(a) - var(b)) / 2.  So one pass adds up the squares of every
dimension and of every sum of two, in whole numbers, and the driver takes the
covariance matrix and its eigenvectors from those few totals.  Entries become
whole numbers first and are centred before they are squared, so nothing is
rounded however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: An entry c counts as floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000

COMPONENTS = 32

#: Steps beyond this count as this many, so that sums of squares stay within 38 digits.
MOST_STEPS = 1 << 53

_LONG = 1 << 63


@dataclass
class Whitening:
    """A fitted transformation.

    A vector in steps, less `near` (the mean to the nearest whole number),
    times `rows`, less the same for the rest of the mean (`left / rows`), gives
    its deviation; `axes` turns that into whitened components.
    """

    rows: int
    near: np.ndarray
    left: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def in_steps(column: pa.Array, dimensions: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors of a list column by length: the length, their rows and their entries in whole steps.

    Null vectors, empty ones and those with a null or non-finite entry are left
    out, and with `dimensions` also those of another length.
    """
    lists = column.cast(pa.large_list(pa.float64()))
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[offsets[1:]] == bad[offsets[:-1]])
    for length in [dimensions] if dimensions else np.unique(lengths[usable & (lengths > 0)]).tolist():
        rows = np.flatnonzero(usable & (lengths == length))
        entries = values[offsets[rows][:, None] + np.arange(length)]
        yield length, rows, np.clip(np.floor(STEPS * entries), -MOST_STEPS, MOST_STEPS).astype(np.int64) + OFFSET


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as 64-bit integers if results up to `largest` fit, else as Python integers."""
    return numbers if largest < _LONG else numbers.astype(object)


def _totals(vectors: DataFrame) -> tuple[int, list[int]] | None:
    """Rows and sums by dimension of the length that most vectors have (ties: the longest)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length, rows, steps in in_steps(batch.column(0)):
                n, total = found.get(length, (0, 0))
                found[length] = n + len(rows), total + _exact(steps, MOST_STEPS * len(rows)).sum(0).astype(object)
        out = [(length, at, n, Decimal(int(t))) for length, (n, total) in found.items() for at, t in enumerate(total)]
        yield pa.RecordBatch.from_arrays([
            pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0)))
        ], names=["length", "at", "n", "total"])

    parts = vectors.mapInArrow(sums, "length int, at int, n long, total decimal(38,0)")
    by_place = parts.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    best = (by_place.groupBy("length").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums"))
            .orderBy(F.desc("n"), F.desc("length")).first())
    return best and (best["n"], [int(s["total"]) for s in best["sums"]])


def _squares(vectors: DataFrame, near: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of squares: of every dimension i as (i, i), and of the sum of dimensions i and j as (i, j).

    A task sends one number for each pair, whatever rows it has.
    """
    dimensions = len(near)
    first, second = np.triu_indices(dimensions)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(first), object)
        for batch in batches:
            for _, rows, steps in in_steps(batch.column(0), dimensions):
                if len(rows):
                    centred = steps - near
                    centred = _exact(centred, 4 * int(np.abs(centred).max()) ** 2 * len(rows))
                    pairs = [centred[:, i + 1:] + centred[:, i:i + 1] for i in range(dimensions)]
                    totals += np.concatenate([(p * p).sum(0) for i, pair in enumerate(pairs) for p in (centred[:, i:i + 1], pair)]
                                             ).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                          pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], names=["i", "j", "squares"])

    parts = vectors.mapInArrow(squares, "i int, j int, squares decimal(38,0)")
    return {(r["i"], r["j"]): int(r["squares"]) for r in
            parts.groupBy("i", "j").agg(F.sum("squares").cast("decimal(38,0)").alias("squares")).collect()}


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening from every usable vector; None if there is none.

    Components are numbered by falling variance.  One without variance has
    whitened values of 0 and doesn't count in `identity_error`, the largest
    entry by which the covariance of the whitened values departs from the
    identity.
    """
    column = vectors.select(vector_col)
    found = _totals(column)
    if not found:
        return None
    n, sums = found
    near = [(2 * s + n) // (2 * n) for s in sums]
    left = [s - n * m for s, m in zip(sums, near, strict=True)]
    squares = _squares(column, np.array(near, np.int64))

    def spread(i: int, j: int) -> int:
        """Variance of dimension i, or of the sum of i and j, times n * n."""
        return n * squares[i, j] - (left[i] + (left[j] if i != j else 0)) ** 2

    size = len(sums)
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = spread(i, i) / (n * n)
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = (spread(i, j) - spread(i, i) - spread(j, j)) / (2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    real = variances > max(variances[0], 0) * size * np.finfo(float).eps
    axes = np.where(real, axes / np.sqrt(np.where(real, variances, 1)), 0)
    error = np.abs(axes.T @ covariance @ axes - np.diag(real.astype(float))).max()
    whole = np.trace(covariance)
    return Whitening(n, np.array(near, np.int64), left, axes, np.maximum(variances, 0) / whole if whole else np.zeros(len(variances)), float(error))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Per usable vector: its id, `deviation` and `whitened`, an array with one value for each component.

    `deviation` is the squared distance from the mean in steps, times the
    square of the number of fitted rows: a whole number, null if it doesn't fit a
    long.  Vectors that are null, empty, of another length than the fitted ones
    or hold a null or non-finite entry are left out.  Rows with a null or
    repeated id are taken like any other; other columns are ignored.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    kind = vectors.schema[id_col].dataType
    id_arrow = to_arrow_type(kind)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        rest, most = np.array(w.left, np.int64), max(map(abs, w.left))
        for batch in batches:
            for size, rows, steps in in_steps(batch.column(1), len(w.near)):
                centred = steps - w.near
                largest = (w.rows * int(np.abs(centred).max(initial=0)) + most) ** 2 * size
                apart = _exact(centred, largest) * w.rows - rest
                deviation = [int(d) if d < _LONG else None for d in (apart * apart).sum(1)]
                white = (centred - rest / w.rows) @ w.axes
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)).cast(id_arrow), pa.array(deviation, pa.int64()),
                    pa.array(list(white), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .mapInArrow(transform, f"id {kind.simpleString()}, deviation long, whitened array<double>").withColumnRenamed("id", id_col))


def whitened_components(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id",
                        components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with the figures of the fit; none if no vector is usable."""
    fitted = fit(vectors, vector_col, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {kind}, component int, n long, deviation long, whitened double, "
                                                        "explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return (whiten(vectors, fitted, vector_col, id_col)
            .select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(id_col, (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
