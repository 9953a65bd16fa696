"""Joins to lookup tables and membership tests.

Lookups (pickup points, postcodes, scores) are small reference tables, but their
size is never assumed: ``small_side`` reads the optimizer's size estimate of the
lookup's plan (file sizes of the scan, shrunk by filters and aggregates) and
only then marks it for broadcast.  A lookup above the bound is left to the
planner, which joins it by shuffle (and adaptive execution can still switch to
a broadcast once the real size is known).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a lookup that is broadcast.
BROADCAST_BOUND = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, without running it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, bound: int = BROADCAST_BOUND) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is within ``bound``."""
    return F.broadcast(df) if estimated_bytes(df) <= bound else df


def lookup(fact: DataFrame, table: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join a fact to a lookup table, broadcasting the lookup when it is small."""
    return fact.join(small_side(table), on=on, how=how)


def flag_membership(df: DataFrame, probe: str, values: DataFrame, value_col: str, name: str) -> DataFrame:
    """SQL ``probe IN (SELECT value_col FROM values)`` kept as a column, with
    SQL's three-valued result: true when the probe is in the set; NULL when
    the probe is NULL, or when it is not found and the set holds a NULL; false
    otherwise.

    The set is reduced to its distinct non-NULL values and joined to the rows
    (a left join, broadcast when small); whether it holds a NULL is a single
    scalar aggregate, so no cross join is needed."""
    members = values.select(F.col(value_col).alias("__member")).where(F.col("__member").isNotNull()).distinct() \
        .withColumn("__hit", F.lit(True))
    set_has_null = values.where(F.col(value_col).isNull()).limit(1).count() > 0
    out = lookup(df, members, df[probe] == F.col("__member"))
    flag = (F.when(F.col(probe).isNull(), F.lit(None).cast("boolean"))
            .when(F.col("__hit"), F.lit(True))
            .when(F.lit(set_has_null), F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))
    return out.withColumn(name, flag).drop("__member", "__hit")
