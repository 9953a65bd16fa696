"""Per-user order history and lifecycle phase of every allocated sale row.

For each sale row the history gives the user's earlier purchase dates and the
running totals through the sale's date, ties included.  It is computed without
a self-join and without a window over all of a user's rows:

1. aggregate rows to one row per (user, sale date), and distinct orders to
   their first date, so each user contributes at most one row per day;
2. run the running sums and "latest earlier date" windows over those daily
   rows (a very active user is a few thousand days, never a huge group);
3. join the daily history back to the sale rows on (user, sale date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import lit_date
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.orders.reports import sale_date
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources

TYPES = ("box", "shop", "addon")


def dated_allocation(allocation: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return allocation.withColumn("sale_date", sale_date(F.col("shipping_date"), settings))


def daily_history(rows: DataFrame) -> DataFrame:
    """Running history per (user_id, sale_date) of rows with both set."""
    rows = rows.where(F.col("user_id").isNotNull() & F.col("sale_date").isNotNull())
    t = F.col("sale_type")
    subscribed = F.col("stripe_subscription_id").isNotNull()
    per_day = rows.groupBy("user_id", "sale_date").agg(
        F.sum("amount_cents").alias("d_total"),
        *[F.sum(F.when(t == x, F.col("amount_cents"))).alias(f"d_{x}") for x in TYPES],
        F.max((t == "box").cast("int")).alias("has_box"), F.max((t == "shop").cast("int")).alias("has_shop"),
        F.max(subscribed.cast("int")).alias("has_sub"))
    first_orders = (rows.groupBy("user_id", "order_id").agg(F.min("sale_date").alias("sale_date"))
                    .groupBy("user_id", "sale_date").agg(F.count(F.lit(1)).alias("d_orders")))
    first_boxes = (rows.where(t == "box").groupBy("user_id", "order_id")
                   .agg(F.min("sale_date").alias("sale_date"), F.max("box_nth").alias("nth"))
                   .groupBy("user_id", "sale_date")
                   .agg(F.count(F.lit(1)).alias("d_box_orders"), F.sum("nth").alias("d_nth")))
    daily = per_day.join(first_orders, ["user_id", "sale_date"], "left") \
        .join(first_boxes, ["user_id", "sale_date"], "left")
    by_user = Window.partitionBy("user_id").orderBy("sale_date")
    upto = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "user_id", "sale_date",
        F.lag("sale_date").over(by_user).alias("prev_order_date"),
        F.max(F.when(F.col("has_box") == 1, F.col("sale_date"))).over(before).alias("prev_box_date"),
        F.max(F.when(F.col("has_shop") == 1, F.col("sale_date"))).over(before).alias("prev_shop_date"),
        F.sum("d_total").over(upto).alias("revenue_total"),
        *[F.sum(f"d_{x}").over(upto).alias(f"revenue_{x}") for x in TYPES],
        F.sum(F.coalesce("d_orders", F.lit(0))).over(upto).alias("orders"),
        F.sum(F.coalesce("d_box_orders", F.lit(0))).over(upto).alias("box_orders"),
        F.sum("d_nth").over(upto).alias("box_nth_sum"),
        F.coalesce(F.max("has_sub").over(before), F.lit(0)).alias("sub_before"))


HISTORY_COLUMNS = ["prev_order_date", "prev_box_date", "prev_shop_date", "revenue_total", "revenue_box",
                   "revenue_shop", "revenue_addon", "orders", "box_orders", "box_nth_sum", "aov"]


ORDER_COLUMNS = ["order_id", "sale_type", "user_id", "sale_date", *HISTORY_COLUMNS]


def order_history(allocation: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Allocated rows with the user's history through each sale date.
    Grain: (order_id, sale_type)."""
    rows = dated_allocation(allocation, settings)
    hist = daily_history(rows).withColumn("aov", F.col("revenue_total") / F.col("orders"))
    return rows.join(hist, ["user_id", "sale_date"], "left")


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per allocated sale row, the user's earlier purchase dates and running totals through the sale date."""
    hist = order_history(allocate(newest_items(Sources(spark, root).sale_docs)))
    return hist.select(*ORDER_COLUMNS)


# Lifecycle phases, tested in this order; the first that holds wins.
PHASES = ("first_purchase", "shop_customer", "subscriber", "promoter", "mega", "former", "other")


def phase_rules(as_of: dt.date, settings: Settings = DEFAULTS) -> dict[str, F.Column]:
    """Conditions of each phase on a history row (NULL never matches)."""
    recent_bound = F.date_sub(lit_date(as_of), settings.churn_days)
    recent = F.col("prev_order_date") > recent_bound  # less than churn_days ago
    subscribed = F.col("stripe_subscription_id").isNotNull()
    unsubscribed = (F.col("sub_before") == 1) & ~subscribed
    repeat = F.col("orders") > 1
    net_revenue = F.col("revenue_total") / settings.vat_divisor / 100
    net_aov = F.col("aov") / settings.vat_divisor / 100
    box_revenue = F.coalesce(F.col("revenue_box"), F.lit(0))
    shop_revenue = F.coalesce(F.col("revenue_shop"), F.lit(0))
    return {
        "first_purchase": (F.col("orders") == 1)
        & (F.col("box_nth").isNull() | ((F.col("box_nth") == 1) & subscribed))
        & (F.col("prev_order_date").isNull() | recent),
        "shop_customer": repeat & (shop_revenue > 0) & recent & ((box_revenue == 0) | unsubscribed),
        "subscriber": repeat & (box_revenue > 0) & subscribed,
        "promoter": repeat & subscribed & (net_revenue > settings.promoter_revenue)
        & ((F.col("box_nth_sum") > settings.promoter_box_nth) | (net_aov > settings.promoter_aov)),
        "mega": repeat & subscribed & (net_revenue > settings.mega_revenue),
        "former": (unsubscribed & ~(F.coalesce(F.col("prev_shop_date") >= F.col("prev_box_date"), F.lit(False))
                                    & F.coalesce(F.col("prev_shop_date") > recent_bound, F.lit(False))))
        | ((F.coalesce(F.col("revenue_total"), F.lit(0)) == 0) & (shop_revenue == 0)
           & (F.col("prev_order_date") <= recent_bound)),
        "other": F.lit(True),
    }


def phase_column(as_of: dt.date, settings: Settings = DEFAULTS, order: tuple[str, ...] = PHASES) -> F.Column:
    rules = phase_rules(as_of, settings)
    expr = None
    for name in order:
        cond = F.coalesce(rules[name], F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_phases(history: DataFrame, as_of: dt.date, settings: Settings = DEFAULTS,
                order: tuple[str, ...] = PHASES) -> DataFrame:
    return history.withColumn("phase", phase_column(as_of, settings, order))


def transaction_phases_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    return with_phases(history, as_of).select(
        "order_id", "sale_type", "user_id", "sale_date", "amount_cents", "orders", "revenue_total", "prev_order_date",
        F.col("stripe_subscription_id").isNotNull().alias("subscribed"), "phase")


def transaction_phases(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Every allocated sale row with the customer's lifecycle phase at that sale."""
    return transaction_phases_of(order_history(allocate(newest_items(Sources(spark, root).sale_docs))), as_of)
