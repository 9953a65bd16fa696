"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Each round replaces links by links to smaller neighbours, first for the
    greater neighbours of every node, then for the smaller ones, until every
    node points straight at its component's smallest.  The number of rounds
    grows with the logarithm of the longest chain.  Only minima are taken per
    node, so a node linked with a third of all others needs no large group."""
    edges = stored(_links(links.select("a", "b")), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("at"), F.least("a", "low").alias("low"))
        high = _links(both.where("b > a").join(low, F.col("a") == F.col("at")).select(F.col("b").alias("a"),
                                                                                      F.col("low").alias("b")))
        low = high.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        moved = high.join(low, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_links(moved.union(low.select("at", "low"))), "links")
        if _is_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links between different nodes, greater node first."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node points at one smaller node that points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up + down > 1").isEmpty()
