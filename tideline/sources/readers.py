"""Readers for the raw sources.

Each source is one Parquet dataset ``<root>/<name>.parquet`` (a file or a folder
of part files).  Reading always applies the declared schema, so column pruning
and filter pushdown reach the Parquet scan and a type change fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.sources.schemas import DDL, schema


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole raw source table with its declared schema."""
    if name not in DDL:
        raise KeyError(f"unknown source {name!r}")
    return spark.read.schema(schema(name)).parquet(source_path(root, name))


class Sources:
    """Lazy access to the raw tables under one root folder.

    ``src.sale_docs`` reads ``<root>/sale_docs.parquet``; each table is read at
    most once per ``Sources`` object so that one job's plan shares the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DDL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]
