"""Promo codes that pickup points hand out, and what they brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.finance.invoices import live_invoice_items_of
from tideline.sources.readers import Sources


def place_promo_usage_of(app_documents: DataFrame, invoice_items: DataFrame, pickup_points: DataFrame) -> DataFrame:
    """One row per pickup point and code: customers who used the code and their discount (negative cents).

    A coupon's invoice item names the code as its second word.  A code that several points
    hand out counts in full at each.  Usage is summed per code before it meets the points."""
    codes = app_documents.where("collection = 'places'").select(
        F.col("_id").alias("place_id"), F.explode("promocodes").alias("code")).select(
        "place_id", F.trim("code.value").alias("promo_code")).where("promo_code <> ''").distinct()
    used = invoice_items.where(F.lower("description").contains("coupon")).groupBy(
        F.get(F.split("description", " "), 1).alias("promo_code")).agg(
        F.countDistinct("customer").alias("customers"), F.sum("amount").alias("cents"))
    names = pickup_points.select(F.col("_id").alias("place_id"), F.col("name").alias("place_name"))
    return codes.join(used, "promo_code", "left").join(names, "place_id", "left").select(
        "place_id", "promo_code", "place_name", F.coalesce("customers", F.lit(0)).alias("coupon_customers"),
        F.coalesce("cents", F.lit(0)).alias("coupon_cents"))


def place_promo_usage(spark: SparkSession, root: str) -> DataFrame:
    """Promo codes of all pickup points with the customers who used them."""
    src = Sources(spark, root)
    return place_promo_usage_of(src.app_documents, live_invoice_items_of(src.invoice_lines), src.pickup_points)
