"""The app's subscriptions compared with those that the payment provider bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources

# The billing interval that stands for each cadence of the app.
INTERVALS = {"weekly": (1, "week"), "biweekly": (2, "week"), "fourweekly": (4, "week"), "monthly": (1, "month")}


def _same_cadence() -> Column:
    """Whether the app's rate means the provider's interval; unknown on both sides is the same."""
    same = F.col("app_rate").isNull() & F.col("provider_interval").isNull() & F.col("provider_interval_count").isNull()
    for rate, (count, interval) in INTERVALS.items():
        same |= (F.col("app_rate").eqNullSafe(F.lit(rate)) & F.col("provider_interval").eqNullSafe(F.lit(interval))
                 & F.col("provider_interval_count").eqNullSafe(F.lit(count)))
    return same


def subscription_reconciliation_of(subscription_log: DataFrame, provider_objects: DataFrame) -> DataFrame:
    """One row per subscription of the app, beside what the provider bills under its id, and one per
    subscription that only the provider knows.

    ``finding`` names the first thing that disagrees, the gravest first."""
    versions = subscription_log.select(
        F.col("_id").alias("subscription_id"), "stripe_id", "_sdc_sequence", F.col("startingat").isNotNull().alias("app_active"),
        F.col("price").alias("app_price"), F.col("quantity").alias("app_quantity"), F.col("rate").alias("app_rate"))
    app = pick_one(versions, ["subscription_id"], [("_sdc_sequence", "max")]).drop("_sdc_sequence")
    billed = provider_objects.where("object = 'subscription'").select(
        F.col("id").alias("provider_id"), (~F.col("status").eqNullSafe(F.lit("canceled"))).alias("provider_active"),
        F.col("plan.amount").alias("provider_price"), F.col("quantity").alias("provider_quantity"),
        F.col("plan.interval").alias("provider_interval"), F.col("plan.interval_count").alias("provider_interval_count"))
    both = app.join(billed.dropDuplicates(["provider_id"]), F.col("stripe_id") == F.col("provider_id"), "full")
    differs = {name: ~F.col(f"app_{name}").eqNullSafe(F.col(f"provider_{name}")) for name in ("active", "price", "quantity")}
    finding = (F.when(F.col("provider_id").isNull(), "missing_at_provider")
               .when(F.col("subscription_id").isNull(), "missing_in_app")
               .when(differs["active"], "status_differs").when(differs["price"], "price_differs")
               .when(differs["quantity"], "quantity_differs").when(~_same_cadence(), "cadence_differs").otherwise("agrees"))
    return both.select(
        "subscription_id", F.coalesce("stripe_id", "provider_id").alias("stripe_id"), "app_active", "provider_active",
        "app_price", "provider_price", "app_quantity", "provider_quantity", "app_rate", "provider_interval",
        "provider_interval_count", finding.alias("finding"))


def subscription_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """All subscriptions of the app and the payment provider, with what disagrees."""
    src = Sources(spark, root)
    return subscription_reconciliation_of(src.subscription_log, src.provider_objects)
