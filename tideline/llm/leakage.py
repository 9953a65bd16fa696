"""Benchmark passages in documents, found by winnowing.

Of the five-word hashes in every ten consecutive words, the least one is the window's
fingerprint.  A passage of ten or more words that a document shares with a benchmark
item has the same fingerprints in both, so no such passage is missed.  Documents are
read once: only windows whose fingerprint a benchmark item has too leave the scan, to be
joined with the items' windows.  Runs of matching windows are the shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import stored
from tideline.llm.words import ALPHANUMERIC, Slice, WordHasher, grams

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Fingerprints are first looked up by their leading bits in a bitmap of fixed size.
PREFIX_BITS = 24
_HITS = "array<struct<fingerprint: long, window: long, start: int, words: int>>"


def _windows(part: Slice, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of every window of ``words`` words inside a row."""
    windows = grams(part.hashes, words)
    marks = windows
    if words == WINDOW_WORDS:
        small = grams(part.hashes, GRAM_WORDS)
        marks = small[:len(windows)].copy()
        for shift in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
            np.minimum(marks, small[shift:shift + len(windows)], out=marks)
    row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
    inside = np.flatnonzero(row[:len(windows)] == row[words - 1:words - 1 + len(windows)])
    return inside, marks[inside], windows[inside]


def _rows(part: Slice, column: pa.Array, found: list[tuple[np.ndarray, ...]], name: str) -> pa.RecordBatch:
    """One row per row of the slice: its number of words and its windows."""
    starts, marks, windows, words = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    row = np.searchsorted(part.bounds, starts, side="right") - 1
    hits = pa.StructArray.from_arrays(
        [pa.array(marks[order].view(np.int64)), pa.array(windows[order].view(np.int64)),
         pa.array((starts - part.bounds[row]).astype(np.int32)), pa.array(words[order].astype(np.int32))],
        ["fingerprint", "window", "start", "words"])
    offsets = np.searchsorted(starts, part.bounds).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [column.slice(part.first, part.rows), pa.array(np.diff(part.bounds).astype(np.int64)),
         pa.ListArray.from_arrays(offsets, hits)], [name, "n_words", "hits"])


def item_windows(items: DataFrame) -> DataFrame:
    """``(item_id, fingerprint, window, words)`` of every distinct window of the items; an
    item shorter than a window is one window, an item without words has none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            for part in hasher.slices(batch.column("text")):
                found = []
                sizes = np.diff(part.bounds)
                for words in np.unique(np.minimum(sizes[sizes > 0], WINDOW_WORDS)):
                    starts, marks, windows = _windows(part, int(words))
                    own = sizes[np.searchsorted(part.bounds, starts, side="right") - 1]
                    fits = np.minimum(own, WINDOW_WORDS) == words
                    found.append((starts[fits], marks[fits], windows[fits], np.full(fits.sum(), words)))
                yield _rows(part, batch.column("item_id"), found, "item_id")

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(scan, f"item_id {kind}, n_words long, hits {_HITS}").select(
        "item_id", F.inline("hits")).drop("start").distinct()


def _bitmap(windows: DataFrame) -> bytes:
    """Which leading bits occur among the fingerprints: 2 MB whatever their number."""
    prefix = F.shiftrightunsigned("fingerprint", 64 - PREFIX_BITS) + 1
    maps = windows.groupBy(F.bitmap_bucket_number(prefix).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(prefix)).alias("bits"))
    out = bytearray((1 << PREFIX_BITS) // 8)
    for bucket, bits in maps.collect():
        out[(bucket - 1) * len(bits):bucket * len(bits)] = bits
    return bytes(out)


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document, its number of words and the windows worth joining."""
    sizes = sorted(row[0] for row in windows.select("words").distinct().collect())
    bitmap = _bitmap(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        known = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for part in hasher.slices(batch.column("text")):
                found = []
                for words in sizes:
                    starts, marks, hashes = _windows(part, words)
                    seen = np.flatnonzero(known[marks >> np.uint64(64 - PREFIX_BITS)])
                    found.append((starts[seen], marks[seen], hashes[seen], np.full(len(seen), words)))
                yield _rows(part, batch.column("doc_id"), found, "doc_id")

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, hits {_HITS}")


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents hold passages of benchmark items.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``.  Words are runs of letters,
    digits and characters outside ASCII, in lower case.  Returns one row per document:
    ``n_words``, ``passages`` (the shared runs as word positions, end exclusive), ``n_hit`` (words
    inside them), ``items`` (ids as text, sorted), ``n_items`` and ``contaminated``.

    Null or empty texts and items have no words and match nothing.  Rows that repeat a
    ``doc_id`` share one result; rows with a null ``doc_id`` are judged each by itself.  Without
    items every document is clean."""
    windows = stored(item_windows(items.where("text is not null")), "item-windows")
    # The key of rows without an id is fixed once they are stored.
    scanned = stored(_candidates(docs, windows).withColumn("nameless", F.col("doc_id").isNull()).withColumn(
        "row", F.coalesce("doc_id", F.monotonically_increasing_id())), "scanned")
    own = ["nameless", "row"]
    keys = ["fingerprint", "window", "words"]
    hits = scanned.where("size(hits) > 0").select(*own, F.inline("hits")).join(
        windows.select(*keys).distinct(), keys)
    hits = stored(hits, "hits")
    # Runs of overlapping or touching windows: one begins where no earlier window reaches.
    spans = hits.select(*own, "start", (F.col("start") + F.col("words")).alias("end")).distinct()
    by_start = Window.partitionBy(*own).orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    runs = spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_start)).groupBy(*own, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    passages = runs.groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    found = hits.select(*own, *keys).distinct().join(windows, keys).groupBy(*own).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    leaks = passages.join(found, own)
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return scanned.drop("hits").join(leaks, own, "left").select(
        "doc_id", "n_words", "passages", F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.col("passages").isNotNull().alias("contaminated"))


def benchmark_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    leaks = benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))
    return leaks.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "passages")
