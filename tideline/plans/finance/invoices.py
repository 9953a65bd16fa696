"""Invoice lines and items of the payment provider, and coupon usage.

A coupon item is a live invoice item whose lower-cased description contains
'coupon'; its amount is negative (a discount).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.orders.reports import sale_date
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources


def live_invoice_items_of(invoice_lines: DataFrame) -> DataFrame:
    """Live-mode invoice rows, dated, with re-extractions collapsed."""
    return invoice_lines.where(F.col("livemode")).select(
        "id", "invoice", "customer", utc_date(F.col("date")).alias("day"), "type", "subscription", "description",
        "amount", "quantity", F.col("plan.id").alias("plan_id"), F.col("plan.amount").alias("plan_amount"),
        F.col("period.start").alias("period_start"), F.col("period.end").alias("period_end")).distinct()


def live_invoice_items(spark: SparkSession, root: str) -> DataFrame:
    """Live-mode invoice rows, dated, with re-extractions collapsed."""
    return live_invoice_items_of(Sources(spark, root).invoice_lines)


def coupon_items(live_items: DataFrame) -> DataFrame:
    return live_items.where(F.lower(F.col("description")).contains("coupon"))


def daily_coupons_of(live_items: DataFrame) -> DataFrame:
    """Per day: coupon customers (counted once per coupon description) and the
    coupon amount."""
    per_coupon = coupon_items(live_items).groupBy("day", "description").agg(
        F.countDistinct("customer").alias("customers"), F.sum("amount").alias("cents"))
    return per_coupon.groupBy("day").agg(F.sum("customers").alias("coupon_customers"),
                                         F.sum("cents").alias("coupon_cents"))


def daily_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Per day: coupon customers (counted once per coupon description) and the coupon amount."""
    return daily_coupons_of(live_invoice_items_of(Sources(spark, root).invoice_lines))


def coupon_code(description):
    """The coupon code is the second word of "Coupon CODE ..."."""
    return F.get(F.split(description, " ", -1), 1)


def coupon_source(code, settings: Settings = DEFAULTS):
    """Acquisition source of a coupon code: the dictionary's when it knows the
    code, else referral for an e-mail-like code, else gift card by prefix."""
    rule = (F.when(code.contains("@"), F.lit("referral"))
            .when(code.startswith(settings.gift_prefix), F.lit("gift_card")))
    if settings.coupon_sources:
        known = F.create_map(*[F.lit(x) for pair in settings.coupon_sources for x in pair])
        return F.coalesce(F.try_element_at(known, code), rule)
    return rule


def customer_coupons_of(live_items: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per payment customer: first coupon source, distinct coupon descriptions,
    coupon amount and latest code."""
    rows = coupon_items(live_items).where(F.col("customer").isNotNull()).withColumn(
        "code", coupon_code(F.col("description")))
    rows = rows.withColumn("source", coupon_source(F.col("code"), settings))
    order = F.struct("day", "id", "description", "amount")
    return rows.groupBy("customer").agg(
        F.min_by(F.struct(F.col("source").alias("v")), order)["v"].alias("first_source"),
        F.countDistinct("description").alias("descriptions"), F.sum("amount").alias("coupon_cents"),
        F.max_by(F.struct(F.col("code").alias("v")), order)["v"].alias("last_code"))


def customer_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Per payment customer: first coupon source, distinct coupon descriptions, coupon amount and latest code."""
    return customer_coupons_of(live_invoice_items_of(Sources(spark, root).invoice_lines))


def coupon_sales_of(allocation: DataFrame, live_items: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Allocated sales matched to coupon items of the same payment customer and day."""
    sales = allocation.select("order_id", "sale_type", "customer",
                              sale_date(F.col("shipping_date"), settings).alias("sale_date"), "amount_cents")
    coupons = coupon_items(live_items).select(
        "customer", F.col("day").alias("sale_date"), F.col("id").alias("coupon_id"),
        F.col("description").alias("coupon_description"), F.col("amount").alias("coupon_cents"))
    return sales.join(coupons, ["customer", "sale_date"], "inner").select(
        "order_id", "sale_type", "customer", "sale_date", "amount_cents", "coupon_id", "coupon_description",
        "coupon_cents").distinct()


def coupon_sales(spark: SparkSession, root: str) -> DataFrame:
    """Allocated sales matched to coupon items of the same payment customer and day."""
    src = Sources(spark, root)
    return coupon_sales_of(allocate(newest_items(src.sale_docs)), live_invoice_items_of(src.invoice_lines))


def charge_promotions_of(charges: DataFrame, live_items: DataFrame) -> DataFrame:
    """Succeeded charge rows (every extraction) with their invoice's items other
    than add-ons ("P'tit plus")."""
    ok = charges.where(F.col("status") == "succeeded").select(
        F.col("id").alias("charge_id"), "created", F.col("_sdc_extracted_at").alias("extracted_at"), "customer",
        F.col("description").alias("charge_description"), F.col("amount").alias("amount_cents"), "invoice")
    items = live_items.where(~F.col("description").contains("tit plus")).select(
        "invoice", F.col("id").alias("item_id"), F.col("description").alias("item_description"),
        F.col("amount").alias("item_cents"))
    return ok.join(items, "invoice", "left").select(
        "charge_id", "created", "extracted_at", "customer", "charge_description", "amount_cents", "item_id",
        "item_description", "item_cents").distinct()


def charge_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded charge rows (every extraction) with their invoice's items other than add-ons ("P'tit plus")."""
    src = Sources(spark, root)
    return charge_promotions_of(src.charges, live_invoice_items_of(src.invoice_lines))
