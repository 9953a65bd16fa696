"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.sources.sinks import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column table ``links``; a component is
    named by its smallest node.

    Links point from the greater node (``node``) to the smaller one (``to``).  A round first
    hangs all greater neighbours of a node under the smallest node that it knows, then all
    smaller ones, and ends when every node hangs under one that hangs nowhere.  Chains
    shorten by a constant factor per round.  A node linked with a third of all others is
    no single group: its minimum is combined before the shuffle, and the joins with these
    minima are on rows that adaptive execution can split."""
    edges = materialized(_downward(links.toDF("node", "to")), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        upper = _hung(both.where("to > node"), _smallest(both))
        lower = _smallest(upper)
        own = lower.select(F.col("from").alias("node"), F.col("smallest").alias("to"))
        edges = materialized(_downward(_hung(upper, lower).unionByName(own)), "links")
        if _settled(edges):
            return edges.toDF("node", "component").union(edges.select("to", "to").distinct())


def _downward(links: DataFrame) -> DataFrame:
    return links.where("node <> to").select(
        F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest of each node and those it is linked to."""
    found = links.groupBy(F.col("node").alias("from")).agg(F.min("to").alias("smallest"))
    return found.select("from", F.least("from", "smallest").alias("smallest"))


def _hung(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Each link's far end linked to the smallest node that the near end knows."""
    moved = links.join(smallest, F.col("node") == F.col("from")).select(
        F.col("to").alias("node"), F.col("smallest").alias("to"))
    return _downward(moved)


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("to", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up + down > 1").isEmpty()
