"""Advertising reports: campaign performance and both platforms' media on one schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.sources.readers import Sources

CAMPAIGN = ("campaign_id", "campaign_name", "ad_network_type", "campaign_budget_period")
SUMS = ("clicks", "invalid_clicks", "impressions", "interactions", "engagements", "video_views", "all_conversions",
        "all_conversions_value", "conversions_value", "view_through_conversions")
MEANS = ("interaction_rate", "average_cost", "average_cpc", "average_cpe", "average_cpm", "average_cpv")
PLATFORMS = {"facebookads": "facebook_ads", "adwords": "adwords"}
# Measures that both platforms report under their own names, and those that one reports alone.
SHARED = ("spend", "clicks_all", "impressions", "purchases", "subscriptions", "purchase_value", "subscription_value",
          "website_purchase_value", "website_subscription_value")
SOCIAL = ("link_clicks", "website_purchases", "website_subscriptions")


def campaign_performance_of(ad_reports: DataFrame) -> DataFrame:
    """Per campaign, network, day and budget: summed measures, cost and budget in euros, the number of ad
    accounts and the plain means of the rates (NULL where a platform leaves a rate undefined)."""
    rows = ad_reports.where("report = 'campaign'")
    return rows.groupBy(*CAMPAIGN, utc_date(F.col("date")).alias("day"),
                        (F.col("campaign_budget_amount_micros") / 1_000_000).alias("budget")).agg(
        *[F.sum(name).alias(name) for name in SUMS], (F.sum("cost_micros") / 1_000_000).alias("cost"),
        F.countDistinct("customer_id").alias("accounts"), *[F.avg(name).alias(f"mean_{name}") for name in MEANS])


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of every ad campaign."""
    return campaign_performance_of(Sources(spark, root).ad_reports)


def _of_platform(name: str) -> Column:
    """The measure ``name`` from the columns of the row's own platform."""
    return F.coalesce(*[F.when(F.col("data_source_type") == source, F.col(f"{name}__{suffix}"))
                        for source, suffix in PLATFORMS.items()])


def unified_media_of(ad_reports: DataFrame) -> DataFrame:
    """Both platforms' daily media rows on one schema; repeated rows count once.

    A measure that a platform lacks is NULL, and rows of other platforms are dropped.
    ``reported_`` columns are the export's own totals, the others are the platform's."""
    rows = ad_reports.where((F.col("report") == "media") & F.col("data_source_type").isin(*PLATFORMS)).distinct()
    return rows.select(
        utc_date(F.col("date")).alias("day"), F.col("data_source_type").alias("platform"), _of_platform("campaign").alias("campaign"),
        *[F.col(name).alias(f"reported_{name}") for name in ("clicks", "impressions", "cost")],
        *[_of_platform(name).alias(name) for name in SHARED],
        *[F.when(F.col("data_source_type") == "facebookads", F.col(f"{name}__facebook_ads")).alias(name) for name in SOCIAL])


def unified_media(spark: SparkSession, root: str) -> DataFrame:
    """Daily media rows of both advertising platforms."""
    return unified_media_of(Sources(spark, root).ad_reports)
