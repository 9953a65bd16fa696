"""Pauses of subscriptions, read from the versions that both exports hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import month_start, utc_date
from tideline.operators.asof import last_known
from tideline.sources.readers import Sources


def version_times(subscription_log: DataFrame, app_documents: DataFrame) -> DataFrame:
    """Every version of a subscription once, also those moved out of the log: when it was written
    and whether the subscription was active."""
    logs = (subscription_log, app_documents.where("collection = 'subscriptions'"))
    recent, moved = (log.select(F.col("_id").alias("subscription_id"), "updatedat", "_sdc_sequence",
                                F.col("startingat").isNotNull().alias("active")) for log in logs)
    return recent.union(moved).distinct()


def subscription_pauses_of(versions: DataFrame) -> DataFrame:
    """One row per pause and calendar month with the days paused in it.

    A pause runs from the first inactive version after an active one to the next active version;
    without one the subscription was cancelled.  Days run from that of the pause, inclusive,
    to that of the resumption, exclusive; a pause within one day has one row with 0."""
    keys, order, month = ["subscription_id"], ["updatedat", "_sdc_sequence"], month_start(F.col("updatedat"))
    # Only changes between active and inactive matter; a first version counts as a change.
    changes = last_known(versions, keys, order, month, F.col("active"), "before").where("not active <=> before")
    pauses = last_known(changes.where("active or before"), keys, order, month, F.struct("active", "updatedat"), "previous")
    pauses = pauses.where("active and not previous.active and previous.updatedat < updatedat").select(
        "subscription_id", F.col("previous.updatedat").alias("paused_at"), F.col("updatedat").alias("resumed_at"))
    first, end = utc_date(F.col("paused_at")), utc_date(F.col("resumed_at"))
    months = F.sequence(month_start(first), F.greatest(month_start(first), month_start(F.date_sub(end, 1))),
                        F.expr("interval 1 month"))
    split = pauses.withColumn("month", F.explode(months))
    return split.withColumn("days_paused", F.datediff(
        F.least(end, F.add_months("month", 1)), F.greatest(first, F.col("month"))))


def subscription_pauses(spark: SparkSession, root: str) -> DataFrame:
    """Pauses of all subscriptions, split over calendar months."""
    src = Sources(spark, root)
    return subscription_pauses_of(version_times(src.subscription_log, src.app_documents))
