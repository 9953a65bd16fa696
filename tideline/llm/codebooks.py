"""Vector code compression: each part of a vector becomes the number of a codebook entry.

Vectors are put on an integer grid.  A component takes few distinct integers, so their
squared differences to all codebook entries are tabulated once per dimension; the distance
of a part is then a sum of table rows, without any multiplication.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.moments import grid_vectors, matrix
from tideline.llm.scratch import small, stored

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
# Vectors whose distances are held in memory at once.
BLOCK_ROWS = 1_024


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of integer ``values`` the nearest entry of each part (the first of equally
    near ones), and the squared distances summed over parts.

    ``codebooks[part, entry]`` are the entries' integers."""
    parts, _, width = codebooks.shape
    codes, errors = np.empty((len(values), parts), dtype=np.int64), np.zeros(len(values), dtype=np.int64)
    for first in range(0, len(values), BLOCK_ROWS):
        block = slice(first, first + BLOCK_ROWS)
        for part, entries in enumerate(codebooks):
            distances = 0
            for place in range(width):
                dictionary, words = np.unique(values[block, part * width + place], return_inverse=True)
                table = (dictionary[:, None] - entries[:, place]) ** 2
                distances += table[words]
            codes[block, part] = distances.argmin(axis=1)
            errors[block] += distances.min(axis=1)
    return codes, errors


def _means(grid: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry moved to the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape
    totals = [f"total_{place}" for place in range(width)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(parts * entries, dtype=np.int64)
        sums = np.zeros((width, parts * entries), dtype=np.int64)
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("values"))
                slots = nearest_entries(values, codebooks)[0] + np.arange(parts) * entries
                used += np.bincount(slots.ravel(), minlength=len(used))
                for place in range(width):  # floats hold the sums of one batch exactly
                    sums[place] += np.bincount(slots.ravel(), values[:, place::width].ravel(), len(used)).astype(np.int64)
        slots = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(column[slots]) for column in (np.arange(len(used)), used, *sums)],
                                         ["slot", "used", *totals])

    schema = ", ".join(f"{name} long" for name in ("slot", "used", *totals))
    moved = codebooks.reshape(-1, width).copy()
    for row in grid.select("values").mapInArrow(scan, schema).groupBy("slot").agg(
            *[F.sum(name).alias(name) for name in ("used", *totals)]).collect():
        moved[row["slot"]] = [row[name] // row["used"] for name in totals]
    return moved.reshape(codebooks.shape)


def fit_codebooks(grid: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``grid(vec_id, values)``: they start as the parts of the vectors with the
    smallest ``vec_id`` (null last), and all vectors refine them in each round.

    Of fewer vectors than ``entries``, each gives one entry."""
    first = grid.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).select("values").collect()
    start = np.array([row["values"] for row in first], dtype=np.int64)
    codebooks = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _means(grid, codebooks)
    return codebooks


def encode(grid: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` with ``code``, the entries' numbers as two hex digits each (for up
    to 256 entries), and ``error``, the squared distance between the vector and its entries."""
    digits = np.array([f"{number:02x}" for number in range(codebooks.shape[1])])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, errors = nearest_entries(matrix(batch.column("values")), codebooks)
                texts = ["".join(row) for row in digits[codes].tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(texts), pa.array(errors)],
                                                 ["vec_id", "label", "code", "error"])

    label = grid.schema["label"].dataType.simpleString()
    return grid.mapInArrow(scan, f"vec_id long, label {label}, code string, error long")


def compressed_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)``, as ``encode`` returns them, and the codebooks.

    Null vectors and those with null or non-finite components are left out.  Rows that repeat
    a ``vec_id`` each count and each get a code.  An empty table gives no rows and no entries."""
    grid = grid_vectors(vectors, SCALE, parts=PARTS)
    if grid.isEmpty():
        return grid.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros(
            (PARTS, 0, 1), dtype=np.int64)
    codebooks = fit_codebooks(grid)
    return stored(encode(grid, codebooks), "codes"), codebooks


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings with the error of each label; null where a sum exceeds 64 bits."""
    codes, codebooks = compressed_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(small(errors), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
