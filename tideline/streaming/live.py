"""Live daily visitors, checkout funnels and ledger balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import parse_yyyymmdd
from tideline.functions.nested import param_string
from tideline.plans.finance.ledger import BUCKETS, bucket_flags, dated_entries, with_balance
from tideline.plans.web.events import CHECKOUT_EVENTS
from tideline.plans.web.funnels import FUNNELS, listed_steps, step_of
from tideline.session import run_dir
from tideline.sources.sinks import read_table, write_batch
from tideline.streaming.runner import run_complete, stream_source


def _store(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


# --- daily visitors -------------------------------------------------------------

def visitor_days(web_events: DataFrame) -> DataFrame:
    """Distinct (day, visitor) pairs of a (streaming) event frame."""
    rows = web_events.select(parse_yyyymmdd(F.col("event_date")).alias("event_day"), "user_pseudo_id") \
        .where(F.col("event_day").isNotNull())
    return rows.dropDuplicates(["event_day", "user_pseudo_id"])


def live_daily_visitors_query(spark: SparkSession, root: str, target: str, checkpoint: str, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the visitor stream; the latest version of the table
    at ``target`` holds the current visitors per day."""
    stream = stream_source(spark, root, "web_events", max_files_per_trigger)
    counts = visitor_days(stream).groupBy("event_day").agg(F.count(F.lit(1)).alias("visitors"))
    return run_complete(spark, counts, _store(target), checkpoint, available_now, processing_time)


def live_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Run the visitor stream over the events present and return the live table of visitors per day."""
    base = run_dir(spark, "live_visitors")
    live_daily_visitors_query(spark, root, f"{base}/table", f"{base}/checkpoint")
    return read_table(spark, f"{base}/table")


# --- checkout funnels -------------------------------------------------------------

_ANY = "__activity__"


def funnel_hits(web_events: DataFrame) -> DataFrame:
    """Distinct (day, device, funnel, step, visitor) hits plus one marker per
    (day, device) with checkout activity (funnel '__activity__')."""
    p = F.col("event_params")
    steps = web_events.where(F.col("event_name").isin(*CHECKOUT_EVENTS)).select(
        parse_yyyymmdd(F.col("event_date")).alias("event_day"), F.col("device.category").alias("device_category"),
        "user_pseudo_id", param_string(p, "checkout_category").alias("checkout_category"),
        param_string(p, "event_action").alias("event_action"), param_string(p, "event_label").alias("event_label")) \
        .where(F.col("event_day").isNotNull())
    hits = step_of(steps).select("event_day", "device_category", "funnel", "step", "user_pseudo_id")
    markers = steps.select("event_day", "device_category", F.lit(_ANY).alias("funnel"), F.lit(-1).alias("step"),
                           F.lit(None).cast("string").alias("user_pseudo_id"))
    return hits.unionByName(markers).dropDuplicates(["event_day", "device_category", "funnel", "step",
                                                     "user_pseudo_id"])


def funnel_table(counts: DataFrame) -> DataFrame:
    """Every listed step of every funnel for each (day, device) with activity."""
    days = counts.where(F.col("funnel") == _ANY).select("event_day", "device_category").distinct()
    grid = days.select("*", F.explode(listed_steps(FUNNELS)).alias("fs")) \
        .select("event_day", "device_category", F.col("fs.funnel").alias("funnel"), F.col("fs.step").alias("step"))
    keys = ["event_day", "device_category", "funnel", "step"]
    hits = counts.where(F.col("funnel") != _ANY).select(*[F.col(k).alias(f"h_{k}") for k in keys],
                                                       F.col("visitors").alias("h_visitors"))
    joined = grid.join(hits, [grid[k].eqNullSafe(hits[f"h_{k}"]) for k in keys], "left")
    return joined.select(*keys, F.coalesce("h_visitors", F.lit(0)).cast("bigint").alias("visitors"))


def live_step_funnels_query(spark: SparkSession, root: str, target: str, checkpoint: str, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_source(spark, root, "web_events", max_files_per_trigger)
    counts = funnel_hits(stream).groupBy("event_day", "device_category", "funnel", "step") \
        .agg(F.count("user_pseudo_id").alias("visitors"))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(funnel_table(df), target, batch_id)

    return run_complete(spark, counts, write, checkpoint, available_now, processing_time)


def live_step_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Run the funnel stream over the events present and return the live table of step visitors."""
    base = run_dir(spark, "live_funnels")
    live_step_funnels_query(spark, root, f"{base}/table", f"{base}/checkpoint")
    return read_table(spark, f"{base}/table")


# --- ledger balance ---------------------------------------------------------------

def ledger_buckets(entries: DataFrame) -> DataFrame:
    """Bucket sums per (day, currency) of entries kept once by id."""
    unique = dated_entries(entries.dropDuplicates(["id"]))
    flags = bucket_flags()
    return unique.groupBy("day", "currency").agg(
        *[F.sum(F.when(flag, F.col("net")).otherwise(F.lit(0))).cast("bigint").alias(name)
          for name, flag in flags.items()])


def streaming_daily_balance_query(spark: SparkSession, root: str, target: str, checkpoint: str, processing_time: str | None = None,
                                  max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_source(spark, root, "ledger_entries", max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(with_balance(df).select("day", "currency", *BUCKETS, "balance"), target, batch_id)

    return run_complete(spark, ledger_buckets(stream), write, checkpoint, available_now, processing_time)


def streaming_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Run the ledger stream over the entries present and return the live daily balance table."""
    base = run_dir(spark, "live_ledger")
    streaming_daily_balance_query(spark, root, f"{base}/table", f"{base}/checkpoint")
    return read_table(spark, f"{base}/table")
