"""Per-key orderings computed without a window over all of a key's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_rank(df: DataFrame, key: str, date: str, name: str = "purchase_rank") -> DataFrame:
    """Rank with gaps of each row by ``date`` within ``key`` (all rows of the
    first date rank 1), as SQL ``rank()`` would give.

    Rows are first counted per (key, date); the rank of a date is one plus the
    rows on earlier dates, a running sum over the key's distinct dates; it is
    joined back on (key, date).  A key with a huge number of rows therefore
    costs one row per date in the window.  Rows with a NULL key or date get a
    NULL rank."""
    per_day = df.where(F.col(key).isNotNull() & F.col(date).isNotNull()) \
        .groupBy(key, date).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_day.select(key, date, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).alias(name))
    return df.join(ranks, [key, date], "left")
