"""Monthly recurring revenue of the box subscriptions, and why it moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import month_start, utc_date
from tideline.operators.asof import last_known
from tideline.sources.readers import Sources

# Deliveries a year of each cadence.
YEARLY_DELIVERIES = {"weekly": 52, "biweekly": 26, "fourweekly": 13, "monthly": 12}
# Worth is counted in whole parts of a euro a month (cents a year), so that sums are exact.
_PARTS = 12 * 100
MOVEMENTS = ("new_revenue", "resumed", "raised", "lowered", "lost")


def monthly_worth_of(subscription_log: DataFrame, app_documents: DataFrame) -> DataFrame:
    """``worth`` of each subscription at the end of every month in which it was changed.

    Versions that lack a price or cadence keep the one known before."""
    own = [F.col("_id").alias("subscription_id"), "updatedat", "_sdc_sequence", "startingat", "price", "rate"]
    moved = app_documents.where("collection = 'subscriptions'").select(
        *own, F.lit(None).cast("string").alias("formula"), F.lit(0).alias("place"))
    versions = subscription_log.select(*own, "formula", F.lit(1).alias("place")).union(moved).distinct()
    keys, order, month = ["subscription_id"], ["updatedat", "_sdc_sequence", "place"], month_start(utc_date(F.col("updatedat")))
    for column in ("price", "rate"):
        versions = last_known(versions, keys, order, month, F.col(column), f"known_{column}", current=True)
    yearly = F.lit(0)
    for rate, deliveries in YEARLY_DELIVERIES.items():
        yearly = F.when(F.col("known_rate") == rate, deliveries).otherwise(yearly)
    billed = F.col("startingat").isNotNull() & (F.col("known_price") > 0) & (
        F.coalesce("formula", F.lit("subscription")) == "subscription")
    worth = F.when(billed, F.col("known_price") * yearly).otherwise(F.lit(0)).cast("long")
    return versions.groupBy("subscription_id", month.alias("month")).agg(F.max_by(worth, F.struct(*order)).alias("worth"))


def recurring_revenue_movements_of(worth: DataFrame) -> DataFrame:
    """One row per month without gaps: recurring revenue in euros at its start and end, and the changes between.

    ``opening + new_revenue + resumed + raised - lowered - lost = closing``."""
    earlier = Window.partitionBy("subscription_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    now, before, best = F.col("worth"), F.col("before"), F.col("best")
    changes = worth.withColumns({"before": F.coalesce(F.last("worth").over(earlier), F.lit(0)),
                                 "best": F.coalesce(F.max("worth").over(earlier), F.lit(0))})
    kind = (F.when((before == 0) & (best == 0), "new_revenue").when(before == 0, "resumed").when(now == 0, "lost")
            .when(now > before, "raised").otherwise("lowered"))
    changes = changes.select("month", kind.alias("kind"), (now - before).alias("change"),
                             ((now > 0).cast("int") - (before > 0).cast("int")).alias("gained"))
    sums = [F.sum(F.when(F.col("kind") == name, F.abs("change")).otherwise(0)).alias(name) for name in MOVEMENTS]
    totals = changes.groupBy("month").agg(*sums, F.sum("change").alias("change"), F.sum("gained").alias("gained"))
    months = totals.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    totals = months.join(totals, "month", "left").fillna(0).withColumns(
        {"closing": F.sum("change").over(so_far), "subscriptions": F.sum("gained").over(so_far)})
    euros = lambda parts, name: (parts / _PARTS).alias(name)
    return totals.select("month", euros(F.col("closing") - F.col("change"), "opening"),
                         *[euros(F.col(name), name) for name in MOVEMENTS], euros(F.col("closing"), "closing"), "subscriptions")


def recurring_revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    """New, resumed, raised, lowered and lost recurring revenue of each month."""
    src = Sources(spark, root)
    return recurring_revenue_movements_of(monthly_worth_of(src.subscription_log, src.app_documents))
