"""Shared pieces of the streaming jobs: sources, state store and sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tideline.sources.readers import source_path
from tideline.sources.schemas import schema

# Disk-backed state (RocksDB) keeps large key sets out of executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_source(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw source read as a stream of Parquet files with its declared schema.

    A source stored as a folder streams its files as they appear; a source
    stored as one file streams that file."""
    path = source_path(root, name)
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def run_complete(spark: SparkSession, result: DataFrame, write_batch, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Run a streaming aggregation whose full result is handed to ``write_batch(df, batch_id)`` after
    every micro-batch.

    ``write_batch`` stores the full result as the batch's version of its
    table (see ``tideline.sources.sinks.write_batch``), so a batch replayed
    after a failure finds its version committed and writes nothing.  With ``available_now`` the query
    processes what is present and stops; otherwise it runs on a timer."""
    use_disk_state(spark)
    writer = result.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
