"""The central sales fact: allocated revenue with history, phase, pickup-point
region and the user's subscription status, stored for its many readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.customers.subscriptions import subscriber_status_of
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.places.points import place_dimension_of
from tideline.plans.retention.history import order_history, with_phases
from tideline.session import tables_dir
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_table


def sales_fact_of(src: Sources, as_of: dt.date, settings: Settings = DEFAULTS,
                  allocation: DataFrame | None = None) -> DataFrame:
    """Grain: (order_id, sale_type).  ``allocation`` may be a stored copy of
    the paid allocation; by default it is computed from the order documents."""
    if allocation is None:
        allocation = allocate(newest_items(src.sale_docs))
    phased = with_phases(order_history(allocation, settings), as_of, settings)
    places = place_dimension_of(src.pickup_points, src.postcode_areas, as_of).select(
        "place_id", "department", "region", "zone", "delivery_type")
    status = subscriber_status_of(src.app_accounts, src.subscription_log).select(
        "user_id", F.col("status").alias("subscription_status"))
    fact = phased.join(places, "place_id", "left").join(status, "user_id", "left")
    area = (F.when(F.col("region").isNull(), F.lit("home_delivery"))
            .when(F.col("region") == settings.capital_region, F.lit("capital")).otherwise(F.lit("provinces")))
    return fact.select(
        "order_id", "sale_type", "user_id", "customer", "sale_date", "shipping_date", "amount_cents", "order_total",
        "box_nth", "rate", "place_id", "place_name", "department", "region", "zone", area.alias("area"),
        "prev_order_date", "prev_box_date", "prev_shop_date", "revenue_total", "revenue_box", "revenue_shop",
        "revenue_addon", "orders", "box_orders", "box_nth_sum", "aov", "phase",
        F.coalesce("subscription_status", F.lit("no_subscription")).alias("subscription_status"))


def sales_fact_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Build, store (as a new version) and return the sales fact."""
    path = write_table(sales_fact_of(Sources(spark, root), as_of), f"{tables_dir(spark, root)}/sales_fact")
    return spark.read.parquet(path)
