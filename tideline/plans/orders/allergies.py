"""Boxes that hold something their subscriber is allergic to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources

# The product type that each allergy of a subscriber is about.
TYPES = {"oysters": "oyster", "shells": "shellfish", "crustaceans": "crustacean", "fishes": "fish"}


def allergy_conflicts_of(sale_docs: DataFrame, subscription_log: DataFrame) -> DataFrame:
    """One row per paid or status-less box order, allergy and product in the box that it forbids.

    The newest version of the order and of its subscription count.  Add-ons are left out, as
    customers pick them themselves.  Only the products of the box leave an order before
    its versions are compared."""
    line = F.arrays_zip(F.col("offerings.value.channel").alias("channel"), F.col("offerings.value.items").alias("items"))
    boxed = F.flatten(F.transform(F.filter(line, lambda x: (x["channel"] == "combo") & x["items"].isNotNull()), lambda x: F.transform(
        x["items"], lambda i: F.struct(i["value"]["product"]["_id"].alias("product_id"),
                                       F.lower(F.trim(i["value"]["product"]["type"])).alias("type")))))
    orders = pick_one(sale_docs.select(
        F.col("_id").alias("order_id"), "updatedat", "channel", F.col("payment.status").alias("status"),
        F.col("subscription._id").alias("subscription_id"), utc_date(F.col("delivery.shippingat")).alias("shipping_date"),
        F.col("delivery.place._id").alias("place_id"), F.col("user._id").alias("user_id"), boxed.alias("products")),
        ["order_id"], [("updatedat", "max")])
    orders = orders.where((F.col("channel") == "combo") & (F.col("status").isNull() | (F.col("status") == "paid")))
    subscribers = pick_one(subscription_log.select(F.col("_id").alias("subscription_id"), "_sdc_sequence", "allergies"),
                           ["subscription_id"], [("_sdc_sequence", "max")])
    allergies = F.array_compact(F.array(*[
        F.when(F.col(f"allergies.{name}"), F.struct(F.lit(name).alias("allergy"), F.lit(kind).alias("forbidden")))
        for name, kind in TYPES.items()]))
    allergic = subscribers.select("subscription_id", F.inline(allergies))
    held = orders.select("order_id", "subscription_id", "shipping_date", "place_id", "user_id", F.inline("products"))
    return held.join(allergic, (held["subscription_id"] == allergic["subscription_id"]) & (F.col("type") == F.col("forbidden"))).select(
        "order_id", "allergy", "product_id", "shipping_date", "place_id", "user_id").distinct()


def allergy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Box orders to repack, with the product and the allergy that it is about."""
    src = Sources(spark, root)
    return allergy_conflicts_of(src.sale_docs, src.subscription_log)
