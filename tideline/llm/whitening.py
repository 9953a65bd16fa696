"""Embedding whitening: independent components of equal variance.

Vectors are put on an integer grid, so their means are exact.  The leading eigenvectors
of the covariance come from contour integration; projections on them, divided by the
standard deviation along each, have the identity as their covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.moments import column_sums, covariance, grid_vectors, matrix
from tideline.llm.scratch import stored
from tideline.llm.spectrum import leading_eigenvectors

SCALE, OFFSET, COMPONENTS = 64, 1_000_000, 32
# Variances below this share of the total are rounding errors, not components.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What was learnt from ``count`` grid vectors with the given exact ``sums``.

    Column i of ``directions`` is a unit eigenvector over the root of its variance, and
    ``explained`` holds each component's share of the total variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from all rows of ``grid(values)``.

    There are fewer than ``components`` components if the vectors vary in fewer directions,
    and none for an empty table or for equal vectors."""
    count, sums = column_sums(grid, "values")
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    spread = covariance(grid, "values", count, sums)
    variances, vectors = leading_eigenvectors(spread, components)
    real = variances > LEAST_SHARE * np.trace(spread)
    return Whitening(count, sums, vectors[:, real] / np.sqrt(variances[real]), variances[real] / np.trace(spread))


def _deviations(values: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances of count * vector from the sums; null beyond 64 bits."""
    gaps = count * values - sums
    large = np.square(gaps.astype(np.float64)).sum(axis=1) > 9.2e18
    return pa.array(np.where(large[:, None], 0, gaps ** 2).sum(axis=1), mask=large)


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id`` with ``whitened``, its components, and ``deviation``: the squared distance from the
    mean, times the squared number of vectors that the model was fitted on (null beyond 64 bits)."""
    mean = np.array([total / model.count for total in model.sums.tolist()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("values"))
                found = (values - mean) @ model.directions
                bounds = np.arange(0, found.size + 1, max(found.shape[1], 1), dtype=np.int32)
                lists = pa.ListArray.from_arrays(bounds[:len(batch) + 1], found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), _deviations(values, model.count, model.sums), lists],
                    ["vec_id", "deviation", "whitened"])

    return grid.select("vec_id", "values").mapInArrow(scan, "vec_id long, deviation long, whitened array<double>")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Whitened rows of ``vectors(vec_id, embedding, label)``, as ``whiten`` returns them, and the model.

    Null vectors and those with null or non-finite components are left out; every other row
    counts, repeated ones too, and gives a row.  Without any variance there are no rows."""
    grid = grid_vectors(vectors, SCALE, OFFSET)
    model = fit_whitening(grid, components)
    if not model.explained.size:
        return grid.select("vec_id", F.lit(None).cast("long").alias("deviation"),
                           F.array().cast("array<double>").alias("whitened")).limit(0), model
    return stored(whiten(grid, model), "whitened"), model


def identity_error(whitened: DataFrame) -> float:
    """Greatest difference between the covariance of the whitened vectors and the identity."""
    count, sums = column_sums(whitened, "whitened")
    return float(np.abs(covariance(whitened, "whitened", count, sums) - np.eye(len(sums))).max()) if count else 0.0


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Leading components of all embeddings, one row for each vector and component."""
    rows, model = whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))
