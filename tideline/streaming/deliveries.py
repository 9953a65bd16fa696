"""Orders due per shipping day and pickup point, kept current while orders change.

Orders arrive as versions in any sequence.  The state store remembers each order's newest
version, whatever the order of arrival.  Every micro-batch counts the newest versions anew, so
a day or place that an order has left no longer counts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.session import run_dir
from tideline.sources.sinks import read_table, write_batch
from tideline.streaming.runner import run_complete, stream_source

KEYS, COUNTS = ["shipping_date", "place_id"], ["box_orders", "shop_orders"]


def order_versions(sale_docs: DataFrame) -> DataFrame:
    """Each order version with the day, place and counters that it adds to."""
    due = F.col("payment.status").isNull() | (F.col("payment.status") == "paid")
    return sale_docs.select(
        F.col("_id").alias("order_id"), F.unix_micros("updatedat").alias("version"),
        utc_date(F.col("delivery.shippingat")).alias("shipping_date"),
        F.col("delivery.place._id").alias("place_id"),
        *[(due & (F.col("channel") == channel)).cast("long").alias(name) for channel, name in zip(("combo", "shop"), COUNTS)])


def newest_versions(versions: DataFrame) -> DataFrame:
    """Each order's newest version; of versions written at one moment the same one wins whichever comes first."""
    return versions.groupBy("order_id").agg(F.max(F.struct("version", *KEYS, *COUNTS)).alias("newest"))


def _store_plan(newest: DataFrame, table: str, batch_id: int) -> None:
    """Store the plan after a batch; a batch that is repeated after a stop counts once."""
    due = newest.select("newest.*").where("box_orders > 0 or shop_orders > 0")
    write_batch(due.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS]), table, batch_id)


def live_delivery_plan_query(spark: SparkSession, root: str, target: str, checkpoint: str, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the order stream; the latest version of the table at ``target`` is the current plan."""
    versions = order_versions(stream_source(spark, root, "sale_docs", max_files_per_trigger))
    return run_complete(spark, newest_versions(versions), lambda df, batch_id: _store_plan(df, target, batch_id), checkpoint,
                        available_now, processing_time)


def live_delivery_plan(spark: SparkSession, root: str) -> DataFrame:
    """Run the order stream over the versions present and return the plan: box and shop orders due per day and place."""
    base = run_dir(spark, "live_deliveries")
    live_delivery_plan_query(spark, root, f"{base}/table", f"{base}/checkpoint")
    return read_table(spark, f"{base}/table")
