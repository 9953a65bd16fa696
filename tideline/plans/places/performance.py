"""Pickup-point performance: subscribers, revenue by type, order counts and
average order values per point, home delivery excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.operators.versions import pick_one
from tideline.plans.customers.subscriptions import newest_versions
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.sources.readers import Sources


def place_performance_of(pickup_points: DataFrame, allocation: DataFrame, subscription_log: DataFrame,
                         sale_docs: DataFrame) -> DataFrame:
    points = pickup_points.where(~F.coalesce(F.col("name").contains("Livraison"), F.lit(False))) \
        .select(F.col("_id").alias("place_id"), "name", "description")
    by_order = Window.partitionBy("order_id")
    rows = allocation.withColumn("has_box", F.max((F.col("sale_type") == "box").cast("int")).over(by_order) == 1)
    t = F.col("sale_type")
    sales = rows.groupBy("place_id").agg(
        F.countDistinct("order_id").alias("orders"),
        *[(F.coalesce(F.sum(F.when(t == x, F.col("amount_cents"))), F.lit(0)) / 100).alias(f"{x}_revenue")
          for x in ("box", "shop", "addon")],
        F.countDistinct(F.when(t == "addon", F.col("order_id"))).alias("addon_orders"),
        F.countDistinct(F.when(~F.col("has_box"), F.col("order_id"))).alias("non_box_orders"),
        (F.sum("amount_cents") / 100).alias("revenue"))
    subs = newest_versions(subscription_log).where((F.col("formula") == "subscription")
                                                   & F.col("startingat").isNotNull())
    subscribers = subs.groupBy(F.col("place._id").alias("place_id")) \
        .agg(F.countDistinct("user._id").alias("subscribers"))
    half = sale_docs.where(F.col("payment.coupon.discountpercentage") == 50).groupBy(
        F.col("user._id").alias("user_id")).agg(F.max("delivery.place._id").alias("place_id")) \
        .groupBy("place_id").agg(F.count(F.lit(1)).alias("half_price_customers"))
    out = points.join(sales, "place_id", "left").join(subscribers, "place_id", "left").join(half, "place_id", "left")
    return out.select(
        "place_id", "name", "description", F.coalesce("subscribers", F.lit(0)).alias("subscribers"),
        F.coalesce("orders", F.lit(0)).alias("orders"), "box_revenue", "shop_revenue", "addon_revenue",
        F.coalesce("addon_orders", F.lit(0)).alias("addon_orders"),
        F.coalesce("non_box_orders", F.lit(0)).alias("non_box_orders"),
        F.try_divide(F.col("revenue"), F.col("orders")).alias("aov"),
        F.try_divide(F.col("shop_revenue"), F.col("non_box_orders")).alias("non_box_aov"),
        F.coalesce("half_price_customers", F.lit(0)).alias("half_price_customers"))


def place_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every pickup point but home delivery with subscribers, revenue by type, order counts and average order
    values."""
    src = Sources(spark, root)
    return place_performance_of(src.pickup_points, allocate(newest_items(src.sale_docs)), src.subscription_log,
                                src.sale_docs)


def place_capacity_of(sale_docs: DataFrame, app_documents: DataFrame) -> DataFrame:
    """Boxes due per pickup point and service day beside the point's cold storage.

    The newest version of each box order counts, if paid or without a status.
    ``free_boxes`` is negative where a point is overfull and NULL where nothing is
    known of its capacity."""
    orders = sale_docs.select(
        "_id", "updatedat", "channel", F.col("payment.status").alias("status"),
        F.col("delivery.place._id").alias("place_id"), utc_date(F.col("delivery.deliveryat")).alias("service_day"))
    newest = pick_one(orders, ["_id"], [(c, "max") for c in ("updatedat", "channel", "status", "place_id", "service_day")])
    boxes = newest.where((F.col("channel") == "combo") & (F.col("status").isNull() | (F.col("status") == "paid"))
                         & F.col("place_id").isNotNull() & F.col("service_day").isNotNull()) \
        .groupBy("place_id", "service_day").agg(F.count(F.lit(1)).alias("boxes"))
    places = pick_one(app_documents.where(F.col("collection") == "places").select(
        F.col("_id").alias("place_id"), "_sdc_sequence", F.col("storageboxes").cast("long").alias("storage_capacity"),
        F.col("iceboxboxes").cast("long").alias("icebox_capacity")), ["place_id"], [("_sdc_sequence", "max")])
    known = F.col("storage_capacity").isNotNull() | F.col("icebox_capacity").isNotNull()
    free = F.coalesce("storage_capacity", F.lit(0)) + F.coalesce("icebox_capacity", F.lit(0)) - F.col("boxes")
    return boxes.join(places.drop("_sdc_sequence"), "place_id", "left").select(
        "place_id", "service_day", "boxes", "storage_capacity", "icebox_capacity", F.when(known, free).alias("free_boxes"))


def place_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Boxes delivered per pickup point and service day against the point's storage and icebox capacity."""
    return place_capacity_of(Sources(spark, root).sale_docs, Sources(spark, root).app_documents)
