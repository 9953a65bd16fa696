"""Revenue allocation: each order's revenue split into shop, box and add-on.

Rules, per (order, sale type) of the newest versions:

* shop: the sum over distinct shop lines of line price x line count;
* box: the subscription price when the order also has an add-on row, else the
  order's total price (the box then carries everything paid);
* add-on: the order's total price minus the subscription price.

So for a box order with add-ons, box + add-on = the order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.plans.orders.items import newest_items
from tideline.sources.readers import read_source
from tideline.functions.dates import utc_date

COLUMNS = ["order_id", "sale_type", "user_id", "shipping_date", "amount_cents", "order_total"]


def allocate(items: DataFrame, paid_only: bool = True) -> DataFrame:
    """Allocated amount per (order, sale type).

    ``items`` are newest item rows (see ``newest_items``).  With ``paid_only``
    only rows of versions whose payment status is NULL or 'paid' count.
    Rows without a sale type take no part.  Grain: (order_id, sale_type)."""
    rows = items.where(F.col("sale_type").isNotNull())
    if paid_only:
        rows = rows.where(F.col("status").isNull() | (F.col("status") == "paid"))
    order_cols = ["user_id", "shipping_at", "total_ttc", "subscription_price", "customer", "stripe_subscription_id",
                  "box_nth", "rate", "place_id", "place_name", "place_description", "margin", "margin_fl",
                  "status", "user_email", "createdat", "channel", "subscription_id", "updatedat"]
    # Distinct lines first: a line repeats once per item.
    lines = (rows.groupBy("order_id", "sale_type", "line_pos", "line_price", "line_count")
             .agg(*[F.max(c).alias(c) for c in order_cols]))
    per_type = (lines.groupBy("order_id", "sale_type")
                .agg(F.sum(F.col("line_price") * F.col("line_count")).alias("shop_value"),
                     *[F.max(c).alias(c) for c in order_cols]))
    by_order = Window.partitionBy("order_id")
    has_addon = F.max((F.col("sale_type") == "addon").cast("int")).over(by_order) == 1
    amount = (F.when(F.col("sale_type") == "shop", F.col("shop_value"))
              .when(F.col("sale_type") == "box",
                    F.when(has_addon, F.col("subscription_price")).otherwise(F.col("total_ttc")))
              .when(F.col("sale_type") == "addon", F.col("total_ttc") - F.col("subscription_price")))
    out = per_type.withColumn("amount_cents", amount.cast("bigint"))
    out = out.withColumn("order_total", F.coalesce(F.sum("amount_cents").over(by_order), F.lit(0)).cast("bigint"))
    return out.withColumn("shipping_date", utc_date(F.col("shipping_at"))).drop("shop_value")


def allocated_revenue(spark: SparkSession, root: str, paid_only: bool = True) -> DataFrame:
    return allocate(newest_items(read_source(spark, root, "sale_docs")), paid_only=paid_only)


def revenue_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders' revenue per (order, sale type)."""
    return allocated_revenue(spark, root).select(*COLUMNS)
