"""Integer grids, sums and covariances of vector columns.

Sums and products are added up in each task, so what Spark shuffles depends on the
vectors' length and not on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.scratch import stored

# Integers beyond this size count as this size, so that squares of differences fit 64 bits.
GRID_LIMIT = 1 << 25


def grid_vectors(vectors: DataFrame, scale: int, offset: int = 0, parts: int = 1) -> DataFrame:
    """``vec_id``, ``label`` and ``values``: each component of ``embedding`` as floor(scale * x) + offset.

    Rows whose vector is null or holds null or non-finite components are left out.  Vectors
    shorter than the longest, or than a multiple of ``parts``, are filled up with zeros."""
    held = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", held.alias("held")).where(
        F.forall("held", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    longest = rows.agg(F.max(F.size("held"))).first()[0] or 0
    width = max(-(-longest // parts), 1) * parts
    filled = F.concat("held", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("held")))
    values = F.transform(filled, lambda x: F.floor(
        F.greatest(F.least(x * scale, F.lit(float(GRID_LIMIT))), F.lit(float(-GRID_LIMIT)))) + offset)
    return stored(rows.select("vec_id", "label", values.alias("values")), "grid")


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_by_place(rows: DataFrame, column: str, kind: str, added: Callable[[np.ndarray], np.ndarray]) -> tuple[int, list]:
    """Number of rows, and the sums over all rows of the numbers that ``added(matrix)`` returns."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if len(batch):
                own = added(matrix(batch.column(0)))
                count, total = count + len(batch), own if total is None else total + own
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(total)), pa.int32()), pa.array(np.append(total.dtype.type(count), total))],
                ["place", "total"])

    found = {row["place"]: row["total"] for row in rows.select(column).mapInArrow(
        scan, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return int(found.get(-1, 0)), [found[place] for place in range(len(found) - 1)]


def column_sums(rows: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of rows and the sum of each component of an array column; exact for integers."""
    kind = rows.schema[column].dataType.elementType.simpleString()
    count, sums = _sum_by_place(rows, column, kind, lambda values: values.sum(axis=0))
    return count, np.array(sums)


def covariance(rows: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of an array column, given its ``column_sums``; the divisor is the number of rows.

    Components are centred before they are multiplied, so a mean far from zero costs no precision."""
    mean = np.array([total / count for total in sums.tolist()])
    upper = np.triu_indices(len(mean))

    def products(values: np.ndarray) -> np.ndarray:
        centred = values - mean
        return (centred.T @ centred)[upper]

    out = np.zeros((len(mean), len(mean)))
    out[upper] = np.array(_sum_by_place(rows, column, "double", products)[1]) / count
    return out + np.triu(out, 1).T
