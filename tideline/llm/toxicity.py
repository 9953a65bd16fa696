"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where.  A logistic model scores each
sentence from its words, and a document is toxic unless all its sentences are clean
(noisy-or).  Training on document labels through that rule teaches the sentence model
which words matter, so scoring also locates the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.scratch import stored
from tideline.llm.words import ALPHANUMERIC, Slice, WordHasher

# Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000
# Words that the sentence model may use, at most, and the least chi-squared value
# between a word's occurrence and the label.
VOCABULARY, LEAST_CHI2 = 2_000, 20.0
_SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", dtype=np.uint8))


@dataclass
class ToxicityModel:
    """Weights of known words (sorted 64-bit hashes) in a sentence's score."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(part: Slice) -> np.ndarray:
    """Number of the sentence of each word, within the slice."""
    row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
    return np.cumsum(_SENTENCE_ENDS[part.data])[part.starts] + row if len(row) else row


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each sentence, with the sentence's number in its document."""
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        for part in hasher.slices(batch.column("text")):
            sentences = _sentences(part)
            docs, words, numbers = [], [], []
            for i, (first, last) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
                if last > first:
                    own = np.stack([sentences[first:last] - sentences[first], part.hashes[first:last].view(np.int64)])
                    own = np.unique(own, axis=1)
                    numbers.append(own[0])
                    words.append(own[1])
                    docs.append(np.full(own.shape[1], i))
            if docs:
                rows = pa.array(np.concatenate(docs) + part.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("toxic").take(rows),
                     pa.array(np.concatenate(numbers).astype(np.int32)), pa.array(np.concatenate(words))],
                    ["doc_id", "toxic", "sentence", "word"])


def _telling_words(words: DataFrame) -> DataFrame:
    """The words that mark toxic documents most clearly."""
    totals = {row["toxic"]: row["n"] for row in words.select("doc_id", "toxic").distinct().groupBy("toxic").agg(
        F.count("*").alias("n")).collect()}
    toxic, clean = (F.lit(float(totals.get(label, 0))) for label in (1, 0))
    seen = words.select("doc_id", "toxic", "word").distinct().groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a + b >= 3").where(F.col("a") * clean > F.col("b") * toxic)
    chi2 = (toxic + clean) * F.pow(F.col("a") * (clean - F.col("b")) - F.col("b") * (toxic - F.col("a")), F.lit(2)) \
        / ((F.col("a") + F.col("b")) * toxic * clean * (toxic + clean - F.col("a") - F.col("b")))
    return seen.select("word", F.try_divide(chi2, F.lit(1.0)).alias("chi2")).where(
        F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "word").limit(VOCABULARY).select("word")


def _train(doc: np.ndarray, sentence: np.ndarray, word: np.ndarray, toxic: np.ndarray, size: int,
           steps: int = 400, rate: float = 0.1, shrink: float = 0.03) -> tuple[np.ndarray, float]:
    """Weights and bias that make noisy-or agree with the documents' labels.

    ``doc`` is the document of each sentence, ``sentence`` and ``word`` the occurrences and
    ``toxic`` the labels.  Adam steps on the log loss, where each unit of weight costs
    ``shrink``: a word whose documents are explained by other words drops out.  No weight is
    negative, so harmless words can't hide an insult."""
    weights = np.zeros(size + 1)
    weights[-1] = -2.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(sentence, weights[word], minlength=len(doc))
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, score), minlength=len(toxic)))
        slope = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[doc] / (1 + np.exp(-score))
        gradient = np.append(np.bincount(word, slope[sentence], minlength=size), slope.sum())
        gradient[:-1] += shrink
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return np.where(weights[:-1] < 0.05, 0, weights[:-1]), float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                 seed: int = 0) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``; null labels are unknown.

    Of more than ``training_rows`` labelled documents a fixed random choice is used.  Spark
    finds the words that tell the classes apart; only their occurrences in the chosen
    documents reach the driver.  Where no word does, as with one class alone, every document
    scores 0."""
    sample = labels.where("toxic is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("labelled")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sample = stored(sample.orderBy(F.xxhash64(F.lit(seed), "labelled"), "labelled").limit(training_rows), "sample")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled")).drop("labelled")
    words = stored(texts.mapInArrow(
        _training_words, "doc_id long, toxic int, sentence int, word long"), "training-words")
    known = np.sort(np.array([row["word"] for row in _telling_words(words).collect()], dtype=np.int64).view(np.uint64))
    if not len(known):
        return ToxicityModel(known, np.zeros(0), -20.0)
    used = words.where(F.col("word").isin(known.view(np.int64).tolist())).toArrow()
    doc_ids, doc = np.unique(used["doc_id"].to_numpy(), return_inverse=True)
    toxic = np.zeros(len(doc_ids), dtype=np.int8)
    toxic[doc] = used["toxic"].to_numpy()
    word = np.searchsorted(known, used["word"].to_numpy().view(np.uint64)).astype(np.int32)
    places, sentence = np.unique(doc << 32 | used["sentence"].to_numpy(), return_inverse=True)
    order = np.lexsort((word, sentence))  # sums don't depend on the order of arrival
    word, sentence, doc = word[order], sentence[order].astype(np.int32), places >> 32
    weights, bias = _train(doc, sentence, word, toxic, len(known))
    return ToxicityModel(known[weights != 0], weights[weights != 0], bias)


def _offending(part: Slice, rows: np.ndarray, firsts: np.ndarray, lasts: np.ndarray,
               scores: np.ndarray) -> pa.ListArray:
    """Sentences as spans of characters in their text, per row of the slice."""
    characters = np.cumsum((part.data & 0xC0) != 0x80)
    row_starts = part.offsets[:-1]
    before = np.where(row_starts > 0, characters[np.maximum(row_starts, 1) - 1], 0) if len(characters) else row_starts
    starts = characters[part.starts[firsts]] - 1 - before[rows]
    ends = characters[part.ends[lasts] - 1] - before[rows]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(scores)],
        ["start", "end", "score"])
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32), spans)


def _scorer(model: ToxicityModel, threshold: float):
    """A function from texts to arrays of scores and offending sentences, slice by slice."""
    hasher = WordHasher(ALPHANUMERIC)
    likely = np.zeros(1 << 20, dtype=bool)  # leading bits of known words
    likely[model.words >> np.uint64(44)] = True

    def scores(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        for part in hasher.slices(texts):
            score = np.zeros(part.rows)
            at = np.flatnonzero(likely[part.hashes >> np.uint64(44)])
            if len(at):
                place = np.minimum(np.searchsorted(model.words, part.hashes[at]), len(model.words) - 1)
                hit = model.words[place] == part.hashes[at]
                at, place = at[hit], place[hit]
            rows = firsts = lasts = np.zeros(0, dtype=np.int64)
            found = np.zeros(0)
            if len(at):
                every = _sentences(part)
                # A word counts once in a sentence.
                pairs = np.unique(np.stack([every[at], place]), axis=1)
                sentences, groups = np.unique(pairs[0], return_inverse=True)
                logits = model.bias + np.bincount(groups, model.weights[pairs[1]])
                firsts, lasts = np.searchsorted(every, sentences), np.searchsorted(every, sentences, "right") - 1
                rows = np.searchsorted(part.bounds, firsts, side="right") - 1
                score = 1 - np.exp(-np.bincount(rows, np.logaddexp(0, logits), minlength=part.rows))
                found = 1 / (1 + np.exp(-logits))
                bad = found >= threshold
                rows, firsts, lasts, found = rows[bad], firsts[bad], lasts[bad], found[bad]
            yield score, _offending(part, rows, firsts, lasts, found)

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs(doc_id, text)`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and
    ``offending``: the sentences that alone reach the threshold, as character spans from
    first to last word.

    Sentences without a known word are clean; a null or empty text has none and scores 0.
    Rows are scored one by one, so repeated rows get equal results."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model, threshold)
        for batch in batches:
            first = 0
            for score, offending in scores(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(score)), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32)), offending],
                    ["doc_id", "score", "predicted", "offending"])
                first += len(score)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, score double, predicted int, "
              "offending array<struct<start: int, end: int, score: double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model, threshold)
        for batch in batches:
            every = [score for score, _ in scores(batch.column("text"))]
            if every:
                yield batch.filter(pa.array(np.concatenate(every) < threshold))

    return docs.mapInArrow(scan, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")
