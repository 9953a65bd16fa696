"""Text quality by regularised quadratic discriminant analysis.

A document is described by a few statistics of its characters and words.  Good and poor
documents each get a normal distribution over them with a covariance of their own: good
texts resemble each other, poor ones fail in many ways.  The score compares the two
densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.moments import column_sums, covariance, matrix
from tideline.llm.scratch import stored
from tideline.llm.toxicity import held_out
from tideline.llm.words import NOT_SPACE, Slice, WordHasher

# Kinds of bytes that are counted; those from the second byte of a character on are none of them.
KINDS = ("lower", "upper", "digit", "stop", "symbol", "space", "line", "foreign")
# Share of a class's covariance that is replaced by the covariance within both classes, and
# the share of each variance that is added to it.
POOLED, RIDGE = 0.1, 0.01


def _kinds() -> np.ndarray:
    """The number of its kind for every byte."""
    bytes_ = np.arange(256)
    kind = np.full(256, KINDS.index("symbol"))
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    kind[np.isin(bytes_, list(b".,;:?'-\"()"))] = KINDS.index("stop")
    kind[bytes_ <= 32], kind[10] = KINDS.index("space"), KINDS.index("line")
    kind[bytes_ >= 0xC0], kind[(bytes_ >= 0x80) & (bytes_ < 0xC0)] = KINDS.index("foreign"), len(KINDS)
    return kind


def _distinct(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Number of distinct words of each row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(rows[new], minlength=count)


def _counts(texts: pa.Array, hasher: WordHasher, kinds: np.ndarray) -> np.ndarray:
    """Per text: bytes of each kind, words, distinct words and words that equal the one before."""
    width = len(KINDS) + 1
    out = np.zeros((len(texts), width + 3), dtype=np.int64)
    cut: dict[int, list[np.ndarray]] = {}  # distinct words of texts that come in several slices
    for part in hasher.slices(texts, cut_rows=True):
        rows = slice(part.first, part.first + part.rows)
        row = np.repeat(np.arange(part.rows), np.diff(part.offsets))
        out[rows, :width] += np.bincount(row * width + kinds[part.data], minlength=part.rows * width).reshape(-1, width)
        out[rows, width] += np.diff(part.bounds)
        row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
        again = (part.hashes[1:] == part.hashes[:-1]) & (row[1:] == row[:-1])
        out[rows, width + 2] += np.bincount(row[1:][again], minlength=part.rows)
        if part.rows == 1:
            cut.setdefault(part.first, []).append(np.unique(part.hashes))
        else:
            out[rows, width + 1] = _distinct(row, part.hashes, part.rows)
    for row, found in cut.items():
        out[row, width + 1] = len(np.unique(np.concatenate(found)))
    return out


def _statistics(counts: np.ndarray) -> np.ndarray:
    """Logarithms of shares, which are closer to normal than the shares themselves.

    Each text counts as if some plain words were added, so very short ones lie near the middle."""
    kinds, (words, distinct, again) = counts[:, :len(KINDS)].T, counts[:, -3:].T
    lower, upper, digit, stop, symbol, space, line, foreign = kinds
    letters = lower + upper + foreign
    total = kinds.sum(axis=0)
    return np.log(np.stack([
        (letters + 100) / (words + 20), (upper + 2) / (letters + 100), (symbol + 1) / (total + 100),
        (digit + 1) / (total + 100), (stop + 3) / (words + 20), (again + 1) / (words + 20),
        (distinct + 20) / (words + 20), (line + 1) / (words + 20)], axis=1))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; null is as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, kinds = WordHasher(NOT_SPACE), _kinds()
        for batch in batches:
            if len(batch):
                found = _statistics(_counts(batch.column("text"), hasher, kinds))
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Normal distributions of poor and good texts, in this order.

    ``factors[i]`` is the inverse of the Cholesky factor of a class's covariance, so that the
    squared length of ``factors[i] @ (x - means[i])`` is the Mahalanobis distance of x;
    ``levels[i]`` holds the rest of the log density and the class's share."""

    means: np.ndarray
    factors: np.ndarray
    levels: np.ndarray


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``statistics``, as ``text_statistics`` returns them, with ``labels(doc_id, quality)``.

    All labelled documents count; null labels and null ids are unknown.  Where a class has no
    documents every text gets the other's score, and 0.5 without any."""
    known = labels.where("quality is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("labelled")).agg(F.max(F.col("quality").cast("int")).alias("quality"))
    rows = stored(statistics.join(known, F.col("doc_id") == F.col("labelled")).select("quality", "statistics"), "labelled")
    width = len(_statistics(np.zeros((1, len(KINDS) + 4), dtype=np.int64))[0])
    counts, means, spreads = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for label in (0, 1):
        own = rows.where(F.col("quality") == label)
        count, sums = column_sums(own, "statistics")
        if count:
            counts[label], means[label] = count, sums / count
            spreads[label] = covariance(own, "statistics", count, sums)
    if not counts.all():
        return QualityModel(means, np.zeros_like(spreads), np.where(counts == counts.max(), 0.0, -50.0))
    shares = counts / counts.sum()
    within = np.tensordot(shares, spreads, axes=1)
    spreads = (1 - POOLED) * spreads + POOLED * within
    spreads += (RIDGE * np.diagonal(spreads, axis1=1, axis2=2) + 1e-9)[:, :, None] * np.eye(width)
    factors = np.linalg.inv(np.linalg.cholesky(spreads))
    return QualityModel(means, factors, np.log(shares) + np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def score_quality(statistics: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id`` with ``score`` (0 to 1, the probability of a good text) and ``predicted`` (1 from
    ``threshold`` on).

    An empty text scores like a very short one.  Rows are scored one by one, so repeated rows
    get equal results."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("statistics"))
                poor, good = (level - np.square((values - mean) @ factor.T).sum(axis=1) / 2
                              for mean, factor, level in zip(model.means, model.factors, model.levels))
                score = 1 / (1 + np.exp(np.clip(poor - good, -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(scan, "doc_id long, score double, predicted int")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learnt from the labels that aren't held out."""
    statistics = stored(text_statistics(spark.read.parquet(f"{root}/documents.parquet")), "statistics")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_quality(statistics, fit_quality(statistics, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
