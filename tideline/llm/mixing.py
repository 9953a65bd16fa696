"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often it should appear in the mix.  Among all
rates that give every source its target number of words, the balanced ones stay
closest to one in relative entropy.  They have the form ``exp(tilt * size)``, cut
at ``max_repeats``, with one tilt per source, found by Newton steps on the convex
dual problem.  The rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import small, stored

# White-space separated words.
WORD = r"[^\x20\x09-\x0D]+"
# Exact sums of rates: results don't depend on the order of addition.
_EXACT = "decimal(38, 9)"


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null; keeps the left column."""
    return left.join(right.withColumnRenamed("source", "other_source"),
                     F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, its number of words (0 for a null text)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with its total ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by weight.  A target stops at ``max_repeats`` times its
    source's size, and the excess is shared by the others by weight.  A source is
    cut exactly if its ratio of limit to weight lies below the common level, so one
    ordered pass finds the level.  The table has one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sources.withColumn("weight", weight).withColumn("limit", limit)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    ranked = ranked.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    ranked = ranked.withColumn("level", F.max(open_level).over(everything))
    return ranked.withColumn("target", F.least("limit", F.col("level") * F.col("weight"))).drop(
        "weight", "limit", "level")


def _rate(tilt: Column, size: Column, max_repeats: int) -> Column:
    """Balanced rate of a document; exponents beyond the limit are never taken."""
    return F.exp(F.least(tilt * size, F.log(F.lit(float(max_repeats)))))


def balance(histogram: DataFrame, targets: DataFrame, max_repeats: int, tolerance: float = 1e-6,
            max_steps: int = 60) -> DataFrame:
    """``targets`` with ``tilt``: the dual solution of each source.

    ``histogram(source, size, n)`` counts documents by source and size, which is all
    that the dual problem needs.  A Newton step that leaves the interval known to hold
    the solution is replaced by halving it.  Tilts are per mean document size
    (``unit``).  A source whose target is at its limit needs no tilt but the greatest."""
    cells = histogram.where("size > 0")
    means = cells.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
    state = _by_source(targets, means, "left")
    full = F.col("target") >= F.col("source_size") * F.lit(max_repeats * (1 - 1e-9))
    state = stored(state.select(
        "source", "source_size", "target", "unit", F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"),
        F.lit(1e9).alias("high"), (full | F.col("unit").isNull()).alias("done")), "tilts")
    limit = F.log(F.lit(float(max_repeats)))
    for _ in range(max_steps):
        if state.where("not done").isEmpty():
            break
        open_ = state.where("not done").select("source", "unit", "tilt")
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), x, max_repeats)
        words = rate * F.col("size") * F.col("n")
        slope = F.when(F.col("tilt") * x < limit, words * x).otherwise(0.0)
        sums = _by_source(cells, open_).groupBy("source").agg(
            F.sum(words.cast(_EXACT)).cast("double").alias("words"),
            F.sum(slope.cast(_EXACT)).cast("double").alias("slope"))
        gap = F.col("target") - F.col("words")
        near = F.abs(gap) <= F.col("target") * tolerance
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        # A Newton step on the logarithms, which are close to linear here.
        step = F.col("tilt") + F.log(F.try_divide("target", "words")) * F.try_divide("words", "slope")
        halved = F.when(high > 1e8, F.greatest(low * 2, F.lit(1.0))).when(
            low < -999, F.least(high * 2, F.lit(-1.0))).otherwise((low + high) / 2)
        moved = F.when((step > low) & (step < high), step).otherwise(halved)
        state = stored(_by_source(state, sums, "left").select(
            "source", "source_size", "target", "unit",
            F.when(F.col("done") | near, F.col("tilt")).otherwise(moved).alias("tilt"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            (F.col("done") | F.coalesce(near, F.lit(True))).alias("done")), "tilts")
    return state.withColumn("tilt", F.when(full, F.lit(1e9)).otherwise(F.col("tilt"))).drop("low", "high", "done")


def rounded_copies(rated: DataFrame, seed: int = 0, stratum_rows: int = 50_000, offsets: int = 32) -> DataFrame:
    """Add ``copies``: ``rate`` rounded to a whole number, fair over each source.

    Documents of a source are dealt into strata of about ``stratum_rows``, so that a
    source of any size is many tasks.  Within a stratum, in order of size, copies are
    handed out whenever the running sum of rates passes a whole number plus an offset.
    No document's copies differ from its rate by one or more, and of ``offsets`` evenly
    spaced offsets each stratum takes the one that comes nearest to its words.  The
    order depends on ``doc_id`` and ``seed`` alone, so reruns agree."""
    unit = 1_000_000  # rates in whole millionths: their running sums are exact
    counts = rated.groupBy("source").agg(F.count("*").alias("rows"))
    dice = F.xxhash64(F.lit(seed), "doc_id")
    order = Window.partitionBy("source", "stratum").orderBy("size", "dice", "doc_id")
    dealt = _by_source(rated, counts).withColumns({
        "stratum": F.pmod(F.shiftright(dice, 20), F.ceil(F.col("rows") / stratum_rows)), "dice": dice,
        "parts": F.round(F.col("rate") * unit).cast("long")}).withColumn(
        "upto", F.sum("parts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    def copies(offset: Column) -> Column:
        whole = lambda total: F.floor((total + offset) / unit)
        return whole(F.col("upto")) - whole(F.col("upto") - F.col("parts"))

    steps = [(2 * i + 1) * unit // (2 * offsets) for i in range(offsets)]
    aim = F.sum((F.col("rate") * F.col("size")).cast(_EXACT)).cast("double")
    misses = [F.struct(F.abs(F.sum(copies(F.lit(o)) * F.col("size")) - aim).alias("miss"), F.lit(o).alias("offset"))
              for o in steps]
    chosen = dealt.groupBy("source", "stratum").agg(F.array_min(F.array(*misses))["offset"].alias("offset"))
    chosen = chosen.withColumnRenamed("stratum", "other_stratum").withColumnRenamed("source", "other_source")
    return dealt.join(chosen, F.col("source").eqNullSafe(F.col("other_source"))
                      & (F.col("stratum") == F.col("other_stratum"))).withColumn(
        "copies", copies(F.col("offset")).cast("int")).drop(
        "rows", "stratum", "dice", "parts", "upto", "other_source", "other_stratum", "offset")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3,
             seed: int = 0) -> DataFrame:
    """How often each document appears in the mix.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per input row with
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its source's words in
    the mix), ``rate``, ``copies`` and ``taken`` (words taken, repeats counted).

    A source cut down keeps short documents rather than long ones, and one raised
    repeats long ones more, as the balance demands.  A null text has size 0 and counts
    as an ordinary document of no words; a null source is a source of its own.
    Repeated rows count as often as they occur.  An empty table gives no rows."""
    sizes = stored(document_sizes(docs).select("doc_id", "source", "size"), "sizes")
    histogram = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "histogram")
    sources = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    tilts = balance(histogram, source_targets(sources, weights, max_repeats), max_repeats)
    rated = _by_source(sizes, tilts).withColumn(
        "rate", F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size") / F.col("unit"), max_repeats))
        .otherwise(F.lit(1.0)))
    return rounded_copies(rated, seed).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_plan`` says."""
    plan = stored(mix_plan(docs, **options).where("copies > 0").groupBy("doc_id").agg(
        F.max("copies").alias("copies")), "copies")
    # Packed, so that no column of the documents can be taken for one of the plan.
    packed = docs.select(F.struct("*").alias("document"))
    joined = packed.join(small(plan), F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn; no document is
    taken more than three times."""
    return mix_plan(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")
