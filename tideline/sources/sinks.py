"""Writers for derived tables.

A stored table is a folder of versions: every write adds a new folder
``<table>/version=<stamp>`` and nothing is ever deleted or rewritten.  Readers
take the latest committed version (Spark's ``_SUCCESS`` marker), so replacing
a table is writing a new version, and a write stopped half-way leaves an
uncommitted folder that no reader sees.

* ``write_table`` writes a new version and records its labels (origin,
  personal data, layer) in a ``_labels.json`` file inside it.
* ``write_batch`` writes the result of one streaming micro-batch as a version
  named by the batch id; a batch replayed after a failure finds its committed
  version and writes nothing.
* ``append_incremental`` appends only rows whose mark is greater than the
  greatest mark already stored; the first run writes everything.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import run_dir

_PREFIX = "version="


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared folder and read back.

    Use it between the rounds of an iterative job: it cuts the lineage, so a lost
    executor repeats the running round only."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jpath(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, table: str) -> list[str]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if child.getName().startswith(_PREFIX) and fs.exists(_jpath(spark, child.toString() + "/_SUCCESS")):
            out.append(child.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the latest committed version of a table, or None."""
    versions = _committed_versions(spark, table)
    return versions[-1] if versions else None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, table: str, labels: dict[str, str] | None = None,
                partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of ``table``; returns the version's path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table.rstrip('/')}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    _write(df, path, partition_by)
    if labels:
        write_labels(df.sparkSession, path, labels)
    return path


def write_labels(spark: SparkSession, path: str, labels: dict[str, str]) -> None:
    """Record a stored table's labels in ``<path>/_labels.json``."""
    fs, _ = _fs(spark, path)
    out = fs.create(_jpath(spark, f"{path}/_labels.json"), False)
    out.write(bytearray(json.dumps(labels, sort_keys=True).encode("utf-8")))
    out.close()


def read_labels_at(spark: SparkSession, path: str) -> dict[str, str]:
    """Labels recorded in one stored folder (empty when none)."""
    fs, _ = _fs(spark, path)
    label_path = _jpath(spark, f"{path}/_labels.json")
    if not fs.exists(label_path):
        return {}
    stream = fs.open(label_path)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = "".join(iter(reader.readLine, None))
    reader.close()
    return json.loads(text)


def read_labels(spark: SparkSession, table: str) -> dict[str, str]:
    path = latest_version(spark, table)
    return {} if path is None else read_labels_at(spark, path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> str | None:
    """Write one micro-batch's full result as version ``batch_id`` of ``table``.

    Versions sort by batch id, so the latest committed one is the current
    result; a replayed batch whose version is already committed is skipped.
    Attempts of a batch are numbered, so only its own folders are looked up,
    however many batches came before."""
    spark = df.sparkSession
    attempt = 0
    while True:
        path = f"{table.rstrip('/')}/{_PREFIX}{batch_id:012d}-{attempt:04d}"
        fs, folder = _fs(spark, path)
        if not fs.exists(folder):
            break
        if fs.exists(_jpath(spark, f"{path}/_SUCCESS")):
            return None
        attempt += 1
    _write(df, path, None)
    return path


def has_rows_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to an append-only table was ever committed.  A stopped first
    write leaves only names that start with an underscore or a dot."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(status.getPath().getName()[0] not in "_." for status in fs.listStatus(p))


def stored_max(spark: SparkSession, path: str, mark: str):
    """Greatest stored value of ``mark`` in an append-only table, or None when
    the table does not exist."""
    if not has_rows_committed(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(mark)).first()[0]


def append_incremental(df: DataFrame, path: str, mark: str, partition_by: str | None = None):
    """Append the rows of ``df`` whose ``mark`` exceeds the stored maximum.

    Returns the greatest mark before the append (None on the first run)."""
    latest = stored_max(df.sparkSession, path, mark)
    rows = df if latest is None else df.where(F.col(mark) > F.lit(latest))
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return latest
