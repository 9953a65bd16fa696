"""Near-duplicate embeddings through a pivot-permutation index.

A few far-apart vectors serve as reference points (pivots).  Each vector is described by
its nearest pivots, and vectors that share enough of them are compared exactly.
Candidates meet in inverted lists, one per pivot, where matrix products count shared
pivots and compute cosines; only link counts and a spanning forest leave a list, never
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.scratch import stored

# Each vector keeps its 8 nearest pivots; candidates share 4 of them at least.
NEAREST, SHARED = 8, 4
# Pivots grow with the square root of the number of vectors, so lists do as well.
LEAST_PIVOTS, MOST_PIVOTS = 64, 2048
# No two pivots are more alike than this: near copies as pivots would come in random order.
MOST_ALIKE = 0.5
# Vectors that pivots are chosen from, at most.
SAMPLE_ROWS = 8_192
BLOCK_ROWS = 1_000


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, padded with zeros to one width."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Far-apart rows of ``sample``, those nearest to fewest rows first.

    Each pivot is the row least similar to all before it, so a big group of copies gives
    no more than one."""
    chosen, best = [0], np.full(len(sample), -2.0)
    while len(chosen) < min(count, len(sample)):
        best = np.maximum(best, sample @ sample[chosen[-1]])
        if best.min() > MOST_ALIKE:
            break
        chosen.append(int(best.argmin()))
    nearest = np.argsort(-(sample @ sample[chosen].T), axis=1)[:, :NEAREST]
    popularity = np.bincount(nearest.ravel(), minlength=len(chosen))
    return sample[np.array(chosen)[np.argsort(popularity, kind="stable")]]


def _described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``near``: each vector's nearest pivots in ascending order."""
    width = pivots.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likeness = _matrix(batch.column("embedding"), width) @ pivots.T
                count = min(NEAREST, len(pivots))
                near = np.sort(np.argsort(-likeness, axis=1, kind="stable")[:, :count], axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, count, dtype=np.int32), near.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(scan, f"{fields}, near array<int>")


def _compare_blocks(width: int, pivots: int, least: float, shared: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, first = table.column("block").to_numpy(), table.column("first")[0].as_py()
        last, pivot = table.column("last")[0].as_py(), table.column("pivot")[0].as_py()
        names, copies = table.column("doc").to_numpy(), table.column("copies").to_numpy()
        vectors = _matrix(table.column("embedding").chunk(0), width)
        near = np.stack(table.column("near").chunk(0).to_numpy(zero_copy_only=False))
        member = np.zeros((len(names), pivots), dtype=np.float32)
        np.put_along_axis(member, near, 1, axis=1)
        ours, theirs = np.flatnonzero(block == first), np.flatnonzero(block == last)
        links = (vectors[ours] @ vectors[theirs].T >= least) & (member[ours] @ member[theirs].T >= shared)
        # A pair is counted in the list of the first pivot it shares.
        links &= member[ours][:, :pivot] @ member[theirs][:, :pivot].T == 0
        if first == last:
            np.fill_diagonal(links, False)
        counts = np.zeros(len(names), dtype=np.int64)
        counts[ours] = links @ copies[theirs]
        if first != last:
            counts[theirs] = links.T @ copies[ours]
        root = np.arange(len(names))
        while True:  # spread the smallest place along the links
            before = root.copy()
            root[ours] = np.minimum(root[ours], np.where(links, root[theirs], len(names)).min(axis=1, initial=len(names)))
            root[theirs] = np.minimum(root[theirs], np.where(links, root[ours][:, None], len(names)).min(
                axis=0, initial=len(names)))
            if (root == before).all():
                break
        linked = counts > 0
        return pa.table({"doc": names[linked], "links": counts[linked], "root": names[root[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label whose cosines reach ``least_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per input row with
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id``
    reachable) and ``kept`` (true for that vector).  Null labels, null or zero vectors and
    those with null or non-finite components are linked with nothing, nor are vectors of
    different lengths.  Rows that repeat a ``vec_id`` count as copies.

    Equal vectors are compared once.  Lists above ``BLOCK_ROWS`` are split into pairs of
    blocks, so a label or group of any size is many small tasks."""
    values = F.col("embedding")
    usable = F.col("label").isNotNull() & F.forall(
        values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable and vec_id is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("doc"), F.count("*").alias("copies")), "vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sample = distinct.select("embedding", "doc").orderBy(F.xxhash64("doc")).limit(SAMPLE_ROWS).toArrow()
    pivots = choose_pivots(_matrix(sample.column("embedding").combine_chunks(), width),
                           int(min(max(count ** 0.5, LEAST_PIVOTS), MOST_PIVOTS)))
    # Two vectors that share SHARED of NEAREST pivots share one of the first of either.
    heads = min(NEAREST, len(pivots)) - min(SHARED, len(pivots)) + 1
    listed = _described(distinct, pivots).withColumn("length", F.size("embedding")).withColumn(
        "pivot", F.explode(F.slice("near", 1, heads)))
    listed = stored(listed, "lists")
    keys = ["label", "length", "pivot"]
    blocks = listed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = listed.join(blocks, keys).withColumn("block", F.pmod(F.hash("doc"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"first": F.least("block", "other"), "last": F.greatest("block", "other")})
    found = stored(dealt.select(*keys, "first", "last", "block", "doc", "copies", "embedding", "near").groupBy(
        *keys, "first", "last").applyInArrow(
        _compare_blocks(width, len(pivots), least_cosine, min(SHARED, len(pivots))),
        "doc long, links long, root long"), "found")
    classes = connected_components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "doc", "left").join(classes, F.col("doc") == F.col("node"), "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "doc").alias("component"))
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    component = F.coalesce("component", "vec_id")
    return rows.join(groups, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
