"""Return on advertising: what campaigns cost and what their visitors bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import month_start
from tideline.functions.nested import param_string
from tideline.operators.asof import last_known
from tideline.sources.readers import Sources

# A purchase is credited to a campaign seen at most this many days before it.
CREDIT_DAYS = 30
_HOUR = 3_600_000_000


def campaign_key(name: Column) -> Column:
    """Campaign names are compared without case and outer spaces; NULL for a blank name."""
    key = F.lower(F.trim(name))
    return F.when(key != "", key)


def purchases_of(web_events: DataFrame) -> DataFrame:
    """Each transaction once, at its earliest event: ``visitor``, ``at`` (epoch microseconds), ``revenue``."""
    revenue = F.col("ecommerce.purchase_revenue")
    first = F.min(F.struct(F.col("event_timestamp").alias("at"), F.col("user_pseudo_id").alias("visitor"),
                           revenue.isNull().alias("unknown"), (-revenue).alias("negated")))
    rows = web_events.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
    return rows.groupBy("ecommerce.transaction_id").agg(first.alias("first")).select(
        "first.visitor", "first.at", (-F.col("first.negated")).alias("revenue"))


def credited_purchases_of(web_events: DataFrame, credit_days: int = CREDIT_DAYS) -> DataFrame:
    """Purchases with ``campaign``: the one in the visitor's latest event that names any, if that was
    no more than ``credit_days`` before the purchase.

    Of several campaigns at one moment the first in the alphabet counts.  Events are first
    reduced to one per visitor and moment, and matched hour by hour, so a robot that makes a
    tenth of all events is many small groups."""
    touches = web_events.select(F.col("user_pseudo_id").alias("visitor"), F.col("event_timestamp").alias("at"),
                                campaign_key(param_string(F.col("event_params"), "campaign")).alias("campaign"))
    touches = touches.where("campaign is not null").groupBy("visitor", "at").agg(F.min("campaign").alias("campaign"))
    rows = touches.select("visitor", "at", "campaign", F.lit(None).cast("double").alias("revenue"), F.lit(False).alias("bought"))
    rows = rows.unionByName(purchases_of(web_events).withColumns(
        {"campaign": F.lit(None).cast("string"), "bought": F.lit(True)}))
    touch = F.when(F.col("campaign").isNotNull(), F.struct("at", "campaign"))
    found = last_known(rows, ["visitor"], ["at", "bought"], F.floor(F.col("at") / _HOUR), touch, "touch").where("bought")
    recent = F.col("at") - F.col("touch.at") <= credit_days * 24 * _HOUR
    return found.select("visitor", "at", "revenue", F.when(recent, F.col("touch.campaign")).alias("campaign"))


def campaign_return_of(ad_reports: DataFrame, web_events: DataFrame) -> DataFrame:
    """Per campaign and month: advertising cost, credited purchases with their revenue in euros, and
    revenue per euro spent (NULL without cost)."""
    costs = ad_reports.where("report = 'campaign'").select(
        campaign_key(F.col("campaign_name")).alias("campaign"), month_start(F.col("date")).alias("month"),
        F.coalesce("cost_micros", F.lit(0)).alias("micros"), F.lit(0).alias("purchases"), F.lit(0.0).alias("revenue"))
    sales = credited_purchases_of(web_events).select(
        "campaign", month_start(F.timestamp_micros("at")).alias("month"), F.lit(0).alias("micros"),
        F.lit(1).alias("purchases"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    totals = costs.unionByName(sales).where("campaign is not null").groupBy("campaign", "month").agg(
        (F.sum("micros") / 1_000_000).alias("cost"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    return totals.withColumn("return_on_cost", F.try_divide("revenue", "cost"))


def campaign_return(spark: SparkSession, root: str) -> DataFrame:
    """Return on advertising per campaign and month."""
    src = Sources(spark, root)
    return campaign_return_of(src.ad_reports, src.web_events)
