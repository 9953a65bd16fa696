"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.orders.items import newest_items
from tideline.sources.readers import Sources
from tideline.sources.sinks import materialized


def product_affinity_of(items: DataFrame) -> DataFrame:
    """For each pair of products in one order: orders with both, orders with each, and ``lift``: how
    many times more often they meet than if they were bought independently.

    ``items(order_id, product_id)`` may repeat.  Pairs are made within each order's set of products,
    which the catalogue bounds, and counted before the shuffle.  So a product in every order
    is no large group, and there are never more pairs to sum up than products squared."""
    baskets = materialized(items.where("product_id is not null").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")), "baskets")
    orders = baskets.count()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = F.transform("products", lambda a, at: F.transform(
        F.slice("products", at + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.product_a", "pair.product_b").agg(
        F.count("*").alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                        (F.col("orders_both") * F.lit(float(orders)) / F.col("orders_a") / F.col("orders_b")).alias("lift"))


def paid_product_affinity_of(items: DataFrame) -> DataFrame:
    """``product_affinity_of`` paid orders and those without a payment status."""
    return product_affinity_of(items.where("status is null or status = 'paid'").select("order_id", "product_id"))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together in paid orders and those without a payment status."""
    return paid_product_affinity_of(newest_items(Sources(spark, root).sale_docs))
