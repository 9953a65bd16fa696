"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs at most the stage that is
    running, and later steps know the table's real size.  Each call takes a new
    folder; the shared folder's own expiry rule clears old ones."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """A narrow table, marked for broadcast if it has few rows (2 million: about 32 MB).

    Beyond that, joins with it shuffle both sides."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def rows_with(rows: DataFrame, key: str | Column, keys: DataFrame, kept: bool = True) -> DataFrame:
    """The rows of a wide table whose ``key`` (a column or an expression of it) is in the one-column
    table ``keys``, or is not if ``kept`` is false."""
    wanted = small(keys.toDF("wanted"))
    own = rows[key] if isinstance(key, str) else key
    return rows.join(wanted, own == wanted["wanted"], "left_semi" if kept else "left_anti")
