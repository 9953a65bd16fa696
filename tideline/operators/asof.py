"""As-of matching: what was last known of a key at some moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[str], slot: Column, value: Column, name: str,
               current: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the same key before each row, or up to and
    including the row itself with ``current``.

    ``order`` sorts a key's rows, and ``slot`` never falls along that order (an hour or a month
    of the first order column).  Rows are sorted within one slot only; from slot to slot
    just the last value is handed on.  So a key that holds a third of all rows is spread
    over its slots.  Rows that are equal in ``order`` come in any sequence.  Keys must not be
    NULL."""
    keys, end = list(keys), 0 if current else -1
    rows = df.withColumns({"__slot": slot, "__value": value})
    within = Window.partitionBy(*keys, "__slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = rows.withColumn("__own", F.last("__value", ignorenulls=True).over(within))
    lasts = rows.groupBy(*keys, "__slot").agg(
        F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*order))).alias("__last"))
    before = Window.partitionBy(*keys).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*[F.col(k).alias(f"__of_{k}") for k in keys], F.col("__slot").alias("__of_slot"),
                           F.last("__last", ignorenulls=True).over(before).alias("__carried"))
    same = [F.col(k) == F.col(f"__of_{k}") for k in keys] + [F.col("__slot") == F.col("__of_slot")]
    return rows.join(carried, same, "left").select(
        *df.columns, F.coalesce("__own", "__carried").alias(name))
