"""What customers are worth by the web channel that first brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import month_start, utc_date
from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources

EARLY_DAYS = 90


def first_contacts_of(web_events: DataFrame) -> DataFrame:
    """Per signed-in user the earliest event of all their visitors, signed in or not.

    A device shared by several people counts for each of them.  Events are first reduced to one
    row per visitor and user, so a robot's many events are few rows."""
    source, medium = F.col("traffic_source.source"), F.col("traffic_source.medium")
    contact = F.struct(F.col("event_timestamp").alias("at"), source.isNull().alias("no_source"), source.alias("source"),
                       medium.isNull().alias("no_medium"), medium.alias("medium"))
    pairs = web_events.groupBy(F.col("user_pseudo_id").alias("visitor"), "user_id").agg(F.min(contact).alias("contact"))
    visitors = pairs.groupBy("visitor").agg(F.min("contact").alias("contact"))
    users = pairs.where("user_id is not null").select("visitor", "user_id")
    return users.join(visitors, "visitor").groupBy("user_id").agg(F.min("contact").alias("contact"))


def customers_of(sale_docs: DataFrame, early_days: int = EARLY_DAYS) -> DataFrame:
    """Per customer: first order, orders and what they paid in cents, in all and in the first days."""
    versions = sale_docs.select("_id", "updatedat", "createdat", F.col("user._id").alias("user_id"),
                                F.col("payment.status").alias("status"), F.col("payment.price.ttc").alias("cents"))
    # Of versions written at one moment the most complete wins, on every run the same.
    orders = pick_one(versions, ["_id"], [(name, "max") for name in ("updatedat", "status", "user_id", "cents")]).where(
        "user_id is not null and coalesce(status, 'paid') = 'paid'").select(
        "user_id", "createdat", F.coalesce("cents", F.lit(0)).alias("cents"))
    first = orders.groupBy("user_id").agg(F.min("createdat").alias("first_order"))
    early = F.unix_micros("createdat") - F.unix_micros("first_order") < early_days * 86_400_000_000
    return orders.join(first, "user_id").groupBy("user_id", "first_order").agg(
        F.count("*").alias("orders"), F.sum(F.when(early, F.col("cents")).otherwise(0)).alias("early_cents"),
        F.sum("cents").alias("cents"))


def channel_customer_value_of(web_events: DataFrame, sale_docs: DataFrame) -> DataFrame:
    """Customers, orders and revenue in euros per first channel and month of the first order.

    The channel is unknown (NULL) for customers not seen on the web before their first order."""
    joined = customers_of(sale_docs).join(first_contacts_of(web_events), "user_id", "left")
    in_time = F.col("contact.at") <= F.unix_micros("first_order")
    return joined.groupBy(
        F.when(in_time, F.col("contact.source")).alias("source"), F.when(in_time, F.col("contact.medium")).alias("medium"),
        month_start(utc_date(F.col("first_order"))).alias("first_month")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"),
        (F.sum("early_cents") / 100).alias("revenue_90_days"), (F.sum("cents") / 100).alias("revenue"))


def channel_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Value of customers by first web channel, so that marketing money goes where lasting customers come from."""
    src = Sources(spark, root)
    return channel_customer_value_of(src.web_events, src.sale_docs)
