"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles.  Each hash function
contributes both the least and the greatest hash of a set to its signature; both
agree between two sets with a probability equal to their similarity, so half as many
hash functions are evaluated as with minima alone.  Documents that agree on all
values of some band of the signature are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.scratch import rows_with, stored
from tideline.llm.words import NOT_SPACE, Slice, WordHasher, grams

SHINGLE_WORDS = 5
# 40 bands of 5 values: a pair of similarity 0.75 is missed once in 50,000 times, one
# of similarity 0.3 is compared one time in ten.
BANDS, BAND_VALUES = 40, 5
# Links need 100 * shared >= 75 * all shingles of both.
SIMILARITY_PERCENT = 75


def shingle_sets(part: Slice) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row of a slice.

    Fewer words than a shingle make one shingle; no words make none."""
    all_grams = grams(part.hashes, SHINGLE_WORDS)
    for first, last in zip(part.bounds[:-1], part.bounds[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(all_grams[first:last - SHINGLE_WORDS + 1])
        else:
            yield grams(part.hashes[first:last], last - first) if last > first else part.hashes[:0]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_SPACE)
    functions = BANDS * BAND_VALUES // 2
    keys = np.random.Generator(np.random.PCG64(7)).integers(1 << 63, size=(functions, 2), dtype=np.uint64)
    for batch in batches:
        for part in hasher.slices(batch.column("text")):
            sets = list(shingle_sets(part))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            every = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            marks = np.zeros((2, part.rows), dtype=np.uint64)
            bands = np.zeros((part.rows, BANDS), dtype=np.uint64)
            if len(full):
                marks[0, full] = np.add.reduceat(every, starts)
                marks[1, full] = np.add.reduceat(every * (every >> np.uint64(7) | np.uint64(1)), starts)
                values = np.empty((len(full), 2 * functions), dtype=np.uint64)
                for i, (mask, factor) in enumerate(keys):
                    hashed = (every ^ mask) * (factor | np.uint64(1))
                    values[:, 2 * i] = np.minimum.reduceat(hashed, starts)
                    values[:, 2 * i + 1] = np.maximum.reduceat(hashed, starts)
                for band in range(BANDS):
                    own = values[:, band * BAND_VALUES:(band + 1) * BAND_VALUES]
                    row = np.concatenate([own, np.full((len(full), 1), band, dtype=np.uint64)], axis=1)
                    bands[full, band] = grams(row.ravel(), BAND_VALUES + 1)[::BAND_VALUES + 1]
            lists = pa.ListArray.from_arrays(
                np.arange(0, part.rows * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.rows), pa.array(sizes),
                 pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)), lists],
                ["doc_id", "n_shingles", "mark", "check", "bands"])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the number of distinct shingles, two 64-bit marks that are equal
    for equal sets, and one hash per band of its min-max signature."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, mark long, check long, bands array<long>")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_SPACE)

    def sets(column: pa.Array) -> list[np.ndarray]:
        return [found for part in hasher.slices(column) for found in shingle_sets(part)]

    for batch in batches:
        common, total = [], []
        for ours, theirs in zip(sets(batch.column("a_text")), sets(batch.column("b_text"))):
            common.append(len(np.intersect1d(ours, theirs, assume_unique=True)))
            total.append(len(ours) + len(theirs) - common[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(total, pa.int64())],
            ["a", "b", "common", "total"])


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the sizes of the intersection (``common``) and the union
    (``total``) of their full shingle sets."""
    ours = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    theirs = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.select("a", "b").join(theirs, "b").join(ours, "a").mapInArrow(
        _overlaps, "a long, b long, common long, total long")


def _linked(tested: DataFrame) -> DataFrame:
    return tested.where(F.col("common") * 100 >= F.col("total") * SIMILARITY_PERCENT).select("a", "b")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct shingle."""
    hasher = WordHasher(NOT_SPACE)
    for batch in batches:
        for part in hasher.slices(batch.column("text")):
            sets = list(shingle_sets(part))
            rows = pa.array(np.repeat(np.arange(part.rows) + part.first, [len(own) for own in sets]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(rows) for name in ("doc", "n", "class")]
                + [pa.array(np.concatenate(sets).view(np.int64))], ["doc", "n", "class", "shingle"])


def _open_pairs(shared: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of documents in different classes that may be linked, of those that meet another class in a band.

    Documents often share a long passage without being alike, and comparing all of them with
    each other would take the square of their number.  So each document's shingles are put in
    one order, from rare to frequent.  Two linked documents share so many that the first
    shingle they have in common has enough others after it in both; the sizes tell how many.
    Only documents that share such an early shingle are paired.  No link is lost by this,
    and a shared passage, which comes last in the order, brings nothing together.  A shingle
    that only one class has can't lead to a pair and comes first."""
    members = shared.join(classes, F.col("doc") == F.col("node"), "left").select(
        "band", "doc", "n", F.coalesce("component", "doc").alias("class"))
    mixed = members.groupBy(F.col("band").alias("mixed")).agg(
        F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most").select("mixed")
    waiting = members.join(mixed, F.col("band") == F.col("mixed"), "left_semi").select("doc", "n", "class").distinct()
    rows = stored(texts.join(waiting, F.col("doc_id") == F.col("doc")).select("doc", "n", "class", "text").mapInArrow(
        _shingle_rows, "doc long, n long, class long, shingle long"), "shingles")
    spread = rows.groupBy("shingle", "class").agg(F.count("*").alias("docs")).groupBy("shingle").agg(
        F.max_by("class", "docs").alias("main"), F.sum("docs").alias("docs"), F.count("*").alias("classes"))
    spread = spread.where("classes > 1").select(F.col("shingle").alias("known"), "main", "docs")
    # Shingles of the document from this one on, in the common order.
    left = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("docs"), "shingle"))
    percent = SIMILARITY_PERCENT
    early = rows.join(spread, F.col("shingle") == F.col("known")).withColumn("left", left).where(
        F.col("left") * 100 >= F.col("n") * percent)
    early = stored(early.select("shingle", "doc", "n", "class", "left", (F.col("class") == F.col("main")).alias("in_main")), "early")
    # The smaller document of a linked pair has the first common shingle even earlier.
    small = early.where(F.col("left") * (100 + percent) >= F.col("n") * 2 * percent)
    large = early.select("shingle", *[F.col(name).alias(f"large_{name}") for name in ("doc", "n", "class", "left", "in_main")])
    enough = F.least("left", "large_left") * (100 + percent) >= (F.col("n") + F.col("large_n")) * percent
    possible = (F.col("n") <= F.col("large_n")) & (F.col("class") != F.col("large_class")) & enough
    # A shingle's largest class isn't joined with itself.
    found = [one.join(other, "shingle").where(possible) for one, other in (
        (small.where("not in_main"), large), (small.where("in_main"), large.where("not large_in_main")))]
    return found[0].union(found[1]).select(
        F.greatest("doc", "large_doc").alias("a"), F.least("doc", "large_doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    Takes ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (true
    for that document).  Documents without words, and null texts, have no shingles and
    are linked with nothing.  A null ``doc_id`` has no group and is kept.  Rows that
    repeat a ``doc_id`` with the same text share their result.

    Documents with equal sets are one candidate.  In each band all documents are first
    compared with the smallest; pairs that this leaves open follow if they share a rare
    shingle.  So a group of thousands of copies costs thousands of comparisons, not millions."""
    marks = ["n_shingles", "mark", "check"]
    signed = stored(signatures(docs), "signatures")
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*marks).agg(
        F.min("doc_id").alias("doc"), F.any_value("bands").alias("bands")), "sets")
    members = sets.select("doc", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("rows")).where("rows > 1")
    shared = stored(members.join(leaders.drop("rows"), "band"), "bands")
    texts = stored(rows_with(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id",
                             shared.select("doc").distinct()), "texts")
    first = shared.where("doc <> leader").select(F.col("doc").alias("a"), F.col("leader").alias("b")).distinct()
    tested = stored(compared(first, texts), "tested")
    links = _linked(tested)
    classes = connected_components(links)
    more = stored(_linked(compared(_open_pairs(shared, texts, classes), texts)), "links")
    if not more.isEmpty():
        classes = connected_components(links.union(more))
    groups = sets.select("doc", *marks).join(classes, F.col("doc") == F.col("node"), "left").select(
        *marks, F.coalesce("component", "doc").alias("component_id"))
    joined = signed.drop("bands").join(groups, marks, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
