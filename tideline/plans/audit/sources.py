"""Row, key and repeat counts of every raw source, read with its declared schema.

Before counting, each table's stored Parquet schema (read from the file
footers, no data scan) is compared with the declared one; a missing field or a
changed type stops the audit.  Rows whose key is NULL are set aside in a
quarantine table per source.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType, TimestampType

from tideline.session import tables_dir
from tideline.sources.readers import read_source, source_path
from tideline.sources.schemas import AUDITED, KEYS, schema
from tideline.sources.sinks import write_table


class SchemaMismatch(ValueError):
    pass


def _mismatches(declared: DataType, stored: DataType, path: str) -> list[str]:
    if isinstance(declared, StructType):
        if not isinstance(stored, StructType):
            return [f"{path}: expected a struct, found {stored.simpleString()}"]
        found = {f.name: f.dataType for f in stored.fields}
        out = []
        for f in declared.fields:
            if f.name not in found:
                out.append(f"{path}.{f.name}: missing")
            else:
                out.extend(_mismatches(f.dataType, found[f.name], f"{path}.{f.name}"))
        return out
    if declared.typeName() == "array":
        if stored.typeName() != "array":
            return [f"{path}: expected an array, found {stored.simpleString()}"]
        return _mismatches(declared.elementType, stored.elementType, f"{path}[]")
    if declared != stored:
        return [f"{path}: expected {declared.simpleString()}, found {stored.simpleString()}"]
    return []


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise SchemaMismatch when the stored schema differs from the declared one."""
    stored = spark.read.parquet(source_path(root, name)).schema
    problems = _mismatches(schema(name), stored, name)
    if problems:
        raise SchemaMismatch("; ".join(problems))


def _comparable(value: Column, kind: DataType) -> Column:
    """The value in a form whose JSON is the same exactly for equal values: both zeros are
    equal, and times differ by microseconds."""
    if not re.search("double|timestamp", kind.simpleString()):
        return value
    if isinstance(kind, DoubleType):
        return value + F.lit(0.0)
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda element: _comparable(element, kind.elementType))
    if isinstance(kind, StructType):
        fields = [_comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal for equal rows only, nested values and nulls included."""
    row = F.struct(*[_comparable(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    # JSON shows all bytes that are not valid UTF-8 alike; the hash tells them apart.
    text = F.concat(F.to_json(row, {"ignoreNullFields": "false"}), F.xxhash64(*df.columns).cast("string"))
    return F.unhex(F.sha2(text, 256))


def audit_table(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row: rows, NULL keys, distinct non-NULL keys and repeated rows."""
    # Repeated rows are counted by grouping identical rows: each group of n
    # copies adds n - 1.  Rows are compared by digest, so that only keys and digests are shuffled,
    # and grouping combines map-side, so a row copied millions of times is one row per task before the shuffle.
    copies = df.select(F.col(key), row_digest(df).alias("digest")).groupBy(key, "digest").agg(F.count(F.lit(1)).alias("n"))
    key_col = F.col(key)
    one = copies.agg(F.sum("n").alias("rows"), F.sum(F.when(key_col.isNull(), F.col("n"))).alias("null_keys"),
                     F.countDistinct(key_col).alias("distinct_keys"), F.count(F.lit(1)).alias("distinct_rows"))
    one = one.select(F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("null_keys", F.lit(0)).alias("null_keys"),
                     "distinct_keys", "distinct_rows")
    return one.select(F.lit(name).alias("table_name"), "rows", "null_keys", "distinct_keys",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def raw_source_audit_of(spark: SparkSession, root: str, quarantine: str | None = None,
                        tables: tuple[str, ...] = AUDITED, parallel_writes: int = 4) -> DataFrame:
    """Audit rows of the given tables; every schema is checked before any
    table is read.  Rows with a NULL key are written to ``<quarantine>/<table>``
    as a new version (the NULL filter reaches the Parquet reader, so row groups without NULL
    keys are skipped); the writes run as concurrent Spark jobs."""
    for name in tables:
        check_schema(spark, root, name)
    frames = {name: read_source(spark, root, name) for name in tables}
    if quarantine:
        def write(name: str) -> None:
            write_table(frames[name].where(F.col(KEYS[name]).isNull()), f"{quarantine}/{name}")
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            list(pool.map(write, tables))
    return reduce(DataFrame.unionByName, [audit_table(frames[n], n, KEYS[n]) for n in tables])


def raw_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the given tables; every schema is checked before any table is read. Rows with a NULL key
    are written to ``<quarantine>/<table>`` (the NULL filter reaches the Parquet reader, so row groups without
    NULL keys are skipped); the writes run as concurrent Spark jobs."""
    return raw_source_audit_of(spark, root, quarantine=f"{tables_dir(spark, root)}/quarantine")
