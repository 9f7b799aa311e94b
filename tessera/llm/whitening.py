"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have mean 0, and their components are uncorrelated with variance 1.
The centred vectors, one per row, are made orthogonal in rounds.  A round sums the
products of all columns over the whole table, factors that small matrix into a
triangular one by Cholesky, and solves every row against it.  A little is added to the
diagonal where rounding or dependent columns would end the factoring.  The
triangular factors of all rounds are multiplied, and the singular vectors of the
product are the components.

A table of any size gives each task one matrix of sums, and only their total, whose
size is the square of the dimension, reaches the driver.

Edge cases: vectors that are null, or hold a null, NaN or infinite entry, are left out,
and so are those whose length is not the most frequent one.  Directions in which the
vectors do not differ are no components, so equal vectors, or none, have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import lookup_array
from tessera.session import run_folder
from tessera.sources.tables import read_table

MOST_ROUNDS = 10
# Largest error of the orthogonal rows' products at which the rounds end.
ORTHOGONAL = 1e-12
# Standard deviations below this share of the largest are rounding errors.
NO_SPREAD = 1e-12


class Whitening(NamedTuple):
    """What ``fit_whitening`` learns; components are the columns of ``directions``, widest first."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.n, 1)) @ (self.directions / np.sqrt(self.variances))


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite entries and the most frequent length, with the vector as doubles."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = rows.where(vector.isNotNull() & finite).withColumn(vector_col, vector)
    size = F.size(f"`{vector_col}`")
    usual = whole.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(size == (usual["size"] if usual else 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)


def _totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for a matrix of them; its size must not depend on their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch.column(0), size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                             names=["place", "value"])

    sums = dict(vectors.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect())
    return np.array([sums[k] for k in range(len(sums))])


def _factor(products: np.ndarray, rows: int, first: bool) -> np.ndarray:
    """Upper triangular Cholesky factor; the first one, and that of dependent columns, is shifted."""
    size = len(products)
    shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 if first else 1e-13 * size
    if not first:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(products + np.linalg.norm(products, 2) * shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int | None = None) -> Whitening:
    """Components of the covariance (divisor n) of a table of whole vectors of one length; by default all of them."""
    column = vectors.select(F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    head = column.first()
    size = len(head.vector) if head else 0
    if not size:
        return Whitening(0, np.zeros(size), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    *sums, n = _totals(column, size, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = np.array(sums), int(n)
    mean, factors = sums / n, []

    def products(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows.T @ rows

    combined = np.eye(size)
    for number in range(MOST_ROUNDS):
        found = _totals(column, size, products).reshape(size, size)
        # Orthogonal rows have products of 1 and 0; 0 only, where columns depend on each other.
        if not found.any() or number and np.abs(found @ found - found).max() < ORTHOGONAL:
            break
        factors.append(_factor(found, n, not number))
        combined = factors[-1] @ combined
    _, spread, directions = np.linalg.svd(found @ combined)
    wide = spread > NO_SPREAD * spread[0]
    variances = spread ** 2 / n
    return Whitening(n, sums, directions[wide][:components].T, variances[wide][:components],
                     (variances / max(variances.sum(), 1e-300))[wide][:components])


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """Largest entry of the whitened vectors' covariance minus the identity; 0 without components."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        white = model.project(rows)
        return white.T @ white

    column = vectors.select(F.col(f"`{vector_col}`").cast("array<double>"))
    found = _totals(column, len(model.sums), products).reshape(size, size)
    return float(np.abs(found / model.n - np.eye(size)).max())


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened vector, an array with one entry per component."""
    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows = model.project(_matrix(column, len(model.sums)))
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))

    return project(vector)


def scaled_deviation(vector: Column, n: int, sums: list[int]) -> Column:
    """Sum of (n * x - sum)**2 over the entries of an integer vector; null if it needs more than 64 bits."""
    apart = F.zip_with(vector, lookup_array(sums, "bigint"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4, steps: int = 256) -> DataFrame:
    """The leading whitened components of every embedding, in whole ``steps`` of 1; equal vectors count once in the fit."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", F.transform("embedding", lambda v: F.floor(v * steps).cast("long")).alias("x"))
    folder = run_folder(spark, "whitening")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    model = fit_whitening(distinct, "x", components)
    if not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(distinct, model, "x")
    parts = F.posexplode(whitened(F.col("x").cast("array<double>"), model)).alias("k", "whitened")
    deviation = scaled_deviation(F.col("x"), model.n, [int(s) for s in model.sums])
    return rows.select("vec_id", deviation.alias("deviation"), parts).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(lookup_array(model.explained.tolist()), F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"))
