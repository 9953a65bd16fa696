"""Reconciliation of payment-provider amounts with app order revenue.

Provider components are summed per (customer, place, sale type) before and
after the billing cutover, order revenue per the same keys, and the two are
full-joined so that amounts seen by only one system stay visible.  Each
customer's coupon total is attached last; it repeats on the customer's rows
and is flagged as not additive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.finance.charges import components_from
from tideline.plans.finance.invoices import coupon_items, live_invoice_items_of
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.settings import DEFAULTS
from tideline.sources.readers import Sources

KEYS = ["customer", "place_id", "sale_type"]


def component_sale_type(component):
    return (F.when(component.isin("box", "box_coupon", "box_referral"), F.lit("box"))
            .when(component.isin("addon", "shop"), component).otherwise(F.lit("other")))


def reconcile(components: DataFrame, allocation: DataFrame, coupons: DataFrame, cutover: dt.datetime) -> DataFrame:
    cut = F.lit(cutover.isoformat(sep=" ")).cast("timestamp")
    before = F.col("created") <= cut
    provider = components.withColumn("sale_type", component_sale_type(F.col("component"))).groupBy(*KEYS).agg(
        F.coalesce(F.sum(F.when(before, F.col("amount_cents"))), F.lit(0)).alias("provider_before_cents"),
        F.coalesce(F.sum(F.when(~before, F.col("amount_cents"))), F.lit(0)).alias("provider_after_cents"),
        F.coalesce(F.sum(F.when(before, F.col("refunded_cents"))), F.lit(0)).alias("refunds_before_cents"),
        F.coalesce(F.sum(F.when(~before, F.col("refunded_cents"))), F.lit(0)).alias("refunds_after_cents"))
    app = allocation.groupBy(*KEYS).agg(F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("app_cents"),
                                        F.countDistinct("order_id").alias("app_orders"))
    p = provider.select(*[F.col(k).alias(f"p_{k}") for k in KEYS], *[c for c in provider.columns if c not in KEYS])
    joined = p.join(app, [p[f"p_{k}"].eqNullSafe(app[k]) for k in KEYS], "full")
    joined = joined.select(*[F.coalesce(F.col(f"p_{k}"), app[k]).alias(k) for k in KEYS],
                           *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                             ("provider_before_cents", "provider_after_cents", "refunds_before_cents",
                              "refunds_after_cents", "app_cents", "app_orders")])
    per_customer = coupons.where(F.col("customer").isNotNull()).groupBy("customer") \
        .agg(F.sum("amount").alias("customer_coupon_cents"))
    out = joined.join(per_customer, "customer", "left")
    return out.select(*KEYS, "provider_before_cents", "provider_after_cents", "refunds_before_cents",
                      "refunds_after_cents", "app_cents", "app_orders",
                      (F.col("provider_after_cents") - F.col("app_cents")).alias("difference_cents"),
                      "customer_coupon_cents", F.lit(False).alias("coupon_total_additive"))


def revenue_reconciliation(spark: SparkSession, root: str, cutover: dt.datetime = DEFAULTS.cutover) -> DataFrame:
    """Provider amounts before and after the cutover reconciled with app order revenue per customer, place and
    sale type."""
    src = Sources(spark, root)
    coupons = coupon_items(live_invoice_items_of(src.invoice_lines))
    return reconcile(components_from(src), allocate(newest_items(src.sale_docs)), coupons, cutover)
