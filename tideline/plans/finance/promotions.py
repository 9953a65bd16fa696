"""Coupon usage, gift cards and discounts in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.operators.versions import keep_latest, pick_one
from tideline.sources.readers import Sources


def latest_coupon_usage_of(app_documents: DataFrame) -> DataFrame:
    """Each user's coupon usages on the last day one of them was updated.

    All rows of that day stay, repeated ones too; usages without a user are one group."""
    usages = app_documents.where("collection = 'coupon_usages'").select(
        F.col("_id").alias("usage_id"), F.col("user._id").alias("user_id"), "user.email", "user.firstname", "user.lastname",
        F.col("coupon._id").alias("coupon_id"), F.col("coupon.type").alias("coupon_type"),
        F.col("coupon.channel").alias("coupon_channel"), "coupon.code", F.col("coupon.freedelivery").alias("free_delivery"),
        "coupon.message", utc_date(F.col("createdat")).alias("created_date"), "updatedat")
    return keep_latest(usages, ["user_id"], utc_date(F.col("updatedat")))


def latest_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Each user's coupon usages on the last day one of them was updated."""
    return latest_coupon_usage_of(Sources(spark, root).app_documents)


def gift_card_balances_of(app_documents: DataFrame) -> DataFrame:
    """Each gift card's versions of its last update day, with face value and amount paid in cents."""
    cards = app_documents.where("collection = 'gift_cards'").select(
        F.col("_id").alias("card_id"), "updatedat", utc_date(F.col("createdat")).alias("created_date"),
        F.col("coupon._id").alias("coupon_id"), F.col("coupon.type").alias("coupon_type"), "coupon.code",
        F.col("coupon.discountpercentage").alias("discount_percentage"),
        F.col("coupon.combodiscountedcount").alias("combo_discounted_count"),
        F.col("coupon.freedelivery").alias("free_delivery"), F.col("payment.price.ttc").alias("face_cents"),
        F.col("payment.paidprice").alias("paid_cents"), "_sdc_sequence")
    latest = keep_latest(cards, ["card_id"], utc_date(F.col("updatedat")), null_safe=False)
    return latest.distinct().drop("_sdc_sequence")


def gift_card_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each gift card's versions of its last update day, with face value and amount paid in cents."""
    return gift_card_balances_of(Sources(spark, root).app_documents)


def active_discounts_of(provider_objects: DataFrame) -> DataFrame:
    """Distinct payment customers whose coupon is valid, with its percentage or amount off."""
    coupon = F.col("discount.coupon")
    return provider_objects.where((F.col("object") == "customer") & coupon["valid"]).select(
        F.col("id").alias("customer"), F.lower(F.trim("email")).alias("email"), coupon["id"].alias("coupon_id"),
        coupon["name"].alias("coupon_name"), coupon["percent_off"].alias("percent_off"),
        coupon["amount_off"].alias("amount_off_cents"), coupon["currency"].alias("currency")).distinct()


def active_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment customers whose coupon is valid, with its percentage or amount off."""
    return active_discounts_of(Sources(spark, root).provider_objects)


def coupon_effectiveness_of(sale_docs: DataFrame, repeat_days: int = 90) -> DataFrame:
    """Per coupon code, over the newest version of each paid (or status-less)
    order: orders, customers and discount given; customers acquired (their
    first order used the code) and how many of them ordered again within
    ``repeat_days`` after that first order."""
    docs = sale_docs.select(F.col("_id").alias("order_id"), "updatedat", "createdat",
                            F.col("user._id").alias("user_id"), F.col("payment.status").alias("status"),
                            F.col("payment.coupon.code").alias("coupon_code"),
                            F.col("payment.coupon.discountprice.ttc").alias("discount_cents"))
    newest = pick_one(docs, ["order_id"], [("updatedat", "max"), ("createdat", "max"), ("coupon_code", "max"),
                                           ("discount_cents", "max"), ("user_id", "max"), ("status", "max")])
    orders = newest.where(F.col("status").isNull() | (F.col("status") == "paid"))
    users = orders.where(F.col("user_id").isNotNull())
    first = pick_one(users.select("user_id", "order_id", "createdat", "coupon_code"), ["user_id"],
                     [("createdat", "min"), ("order_id", "min")])
    first = first.select("user_id", F.col("order_id").alias("first_order"), F.col("createdat").alias("first_at"),
                         F.col("coupon_code").alias("first_code")).where(F.col("first_code").isNotNull())
    later = users.join(first, "user_id").where(
        (F.col("order_id") != F.col("first_order")) & (F.col("createdat") >= F.col("first_at"))
        & (F.col("createdat") <= F.col("first_at") + F.expr(f"INTERVAL {int(repeat_days)} DAYS")))
    repeaters = later.select("user_id").distinct().withColumn("repeat", F.lit(1))
    acquired = first.join(repeaters, "user_id", "left").groupBy(F.col("first_code").alias("coupon_code")).agg(
        F.count(F.lit(1)).alias("acquired_customers"),
        F.count(F.col("repeat")).alias("repeat_customers"))
    used = orders.where(F.col("coupon_code").isNotNull()).groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("user_id").alias("customers"),
        F.coalesce(F.sum("discount_cents"), F.lit(0)).alias("discount_cents"))
    out = used.join(acquired, "coupon_code", "left")
    return out.select("coupon_code", "orders", "customers", "discount_cents",
                      F.coalesce("acquired_customers", F.lit(0)).alias("acquired_customers"),
                      F.coalesce("repeat_customers", F.lit(0)).alias("repeat_customers"),
                      F.try_divide(F.col("repeat_customers"), F.col("acquired_customers")).alias("repeat_rate"))


def coupon_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon code, over the newest version of each paid (or status-less) order: orders, customers and
    discount given; customers acquired (their first order used the code) and how many of them ordered again
    within ``repeat_days`` after that first order."""
    return coupon_effectiveness_of(Sources(spark, root).sale_docs)
