"""Reduction of append-only version logs.

Every source is an append-only log with several rows per entity.  Two
reductions are used:

* ``pick_one``: exactly one row per key, chosen by an ordering with explicit
  tie-breakers.  It is one aggregation (``max_by`` of the whole row) so Spark
  combines map-side before the shuffle and a key with millions of versions costs
  one row per task, not one huge group.
* ``keep_latest``: every row carrying the greatest value of a version column for
  its key, ties included.  The greatest value per key is aggregated map-side,
  then rows are matched to it with a semi join; adaptive execution splits a
  skewed key of the large side across tasks.  The join can use only the
  leading key (``join_on``), the rest being compared after the join, so that
  later steps keyed by that leading key reuse the join's partitioning.

NULL key values form one group, as they would in a SQL window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType, DateType, TimestampNTZType


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rank_key(df: DataFrame, order: Sequence[tuple[str | Column, str]]) -> Column:
    """A struct that is greatest for the wanted row.

    ``order`` lists (column, 'max' | 'min') in priority order.  'min' on
    numbers, dates and timestamps is turned into 'max' of the negated value;
    'min' on text is only allowed when every item is 'min' (the struct is then
    minimised instead, see ``pick_one``)."""
    fields = []
    for i, (c, how) in enumerate(order):
        col = _as_col(c)
        if how == "min":
            dtype = df.select(col).schema.fields[0].dataType
            if isinstance(dtype, (TimestampType, TimestampNTZType)):
                col = -F.unix_micros(col.cast("timestamp"))
            elif isinstance(dtype, DateType):
                col = -F.unix_date(col)
            elif isinstance(dtype, NumericType):
                col = -col
            else:
                raise TypeError("'min' on text needs every ordering item to be 'min'")
        fields.append(col.alias(f"o{i}"))
    return F.struct(*fields)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (see ``_rank_key``).

    NULLs in an ordering column lose to any value.  The caller must make the
    ordering total (end it with a unique column) for a deterministic result."""
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    if all(how == "min" for _, how in order):
        # min_by ignores NULL orderings only at the top level, and a struct is
        # never NULL; NULL fields sort first, so push them last explicitly.
        rank = F.struct(*[F.struct(_as_col(c).isNull().alias("n"), _as_col(c).alias("v")).alias(f"o{i}")
                          for i, (c, _) in enumerate(order)])
        picked = F.min_by(row, rank)
    else:
        picked = F.max_by(row, _rank_key(df, order))
    out = df.groupBy(*keys).agg(picked.alias("__row"))
    return out.select(*keys, *[F.col("__row")[c].alias(c) for c in payload])


def _same(a: Column, b: Column, null_safe: bool) -> Column:
    """Equality written as two comparisons, so the planner keeps it as a
    post-join condition instead of a join key."""
    both = (a >= b) & (a <= b)
    return ((a.isNull() & b.isNull()) | both) if null_safe else both


def keep_latest(df: DataFrame, keys: Sequence[str], version: str | Column,
                null_safe: bool = True, join_on: Sequence[str] | None = None) -> DataFrame:
    """Rows whose version equals the greatest version of their key (ties kept).

    Only the ``join_on`` keys (default: all keys) are join keys; the other keys
    and the version are compared after the join.  The result is then
    hash-partitioned on ``join_on`` alone, which later aggregations and windows
    on any superset of those keys reuse without another shuffle.  With
    ``null_safe=False`` the caller guarantees non-NULL keys."""
    join_on = list(join_on or keys)
    vcol = _as_col(version)
    tagged = df.withColumn("__v", vcol)
    latest = tagged.groupBy(*keys).agg(F.max("__v").alias("__max"))
    latest = latest.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__max")
    cond = []
    for k in keys:
        a, b = tagged[k], latest[f"__k_{k}"]
        if k in join_on:
            cond.append(a.eqNullSafe(b) if null_safe else a == b)
        else:
            cond.append(_same(a, b, null_safe))
    cond.append(tagged["__v"] >= latest["__max"])
    return tagged.join(latest, on=cond, how="left_semi").drop("__v")


def first_per_key(df: DataFrame, keys: Sequence[str], value: str | Column,
                  order: Sequence[tuple[str | Column, str]], name: str) -> DataFrame:
    """One row per key with the value of its first row by ``order`` (NULL kept)."""
    base = df.select(*keys, _as_col(value).alias("__val"), *[_as_col(c).alias(f"__k{i}")
                                                            for i, (c, _) in enumerate(order)])
    picked = pick_one(base, keys, [(f"__k{i}", how) for i, (_, how) in enumerate(order)])
    return picked.select(*keys, F.col("__val").alias(name))
