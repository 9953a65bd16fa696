"""Subscriptions: the version log flattened, reduced and labelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import (days_between, lit_date, local_date, months_between_calendar, utc_date,
                                      years_between_calendar)
from tideline.operators.versions import keep_latest, pick_one
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources


def distinct_versions(subscription_log: DataFrame) -> DataFrame:
    """One row per (subscription, sequence); re-deliveries are copies."""
    return subscription_log.dropDuplicates(["_id", "_sdc_sequence"])


def newest_versions(subscription_log: DataFrame) -> DataFrame:
    """The version with the greatest sequence of each subscription."""
    return pick_one(subscription_log, ["_id"], [("_sdc_sequence", "max"), ("updatedat", "max"),
                                                ("_sdc_received_at", "max")])


def subscription_versions_of(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Every subscription version with status and age at ``as_of``."""
    v = distinct_versions(subscription_log)
    start = utc_date(F.col("startingat"))
    today = lit_date(as_of)
    return v.select(
        F.col("_id").alias("subscription_id"), F.col("_sdc_sequence").alias("sequence"), "stripe_id",
        F.col("user._id").alias("user_id"), F.col("user.email").alias("email"), "formula", "rate", "price",
        "quantity", F.when(F.col("startingat").isNull(), F.lit("Cancelled")).otherwise(F.lit("Active"))
        .alias("status"), start.alias("start_date"), days_between(start, today).alias("age_days"),
        months_between_calendar(start, today).alias("age_months"),
        years_between_calendar(start, today).alias("age_years"), F.col("place._id").alias("place_id"),
        F.col("allergies.oysters").alias("allergy_oysters"),
        F.col("allergies.crustaceans").alias("allergy_crustaceans"),
        F.col("upcoming.shippingat").alias("next_shippingat"))


def subscription_versions(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Every subscription version with status and age at ``as_of``."""
    return subscription_versions_of(Sources(spark, root).subscription_log, as_of)


def current_subscriptions_of(subscription_log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Newest version of each subscription, next shipping and delivery as local dates."""
    v = newest_versions(subscription_log)
    tz = settings.time_zone
    return v.select(
        F.col("_id").alias("subscription_id"), "stripe_id", F.col("user._id").alias("user_id"), "formula", "rate",
        "price", "quantity", "startingat", F.col("place._id").alias("place_id"),
        local_date(F.col("upcoming.shippingat"), tz).alias("next_shipping_date"),
        local_date(F.col("upcoming.deliveryat"), tz).alias("next_delivery_date"))


def current_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each subscription, next shipping and delivery as local dates."""
    return current_subscriptions_of(Sources(spark, root).subscription_log)


def subscriber_status_of(app_accounts: DataFrame, subscription_log: DataFrame) -> DataFrame:
    """Each user labelled subscriber, former or lead from their highest-sequence
    subscription rows of any formula."""
    rows = subscription_log.select(F.col("user._id").alias("user_id"), "_sdc_sequence", "formula", "startingat") \
        .where(F.col("user_id").isNotNull())
    latest = keep_latest(rows, ["user_id"], "_sdc_sequence", null_safe=False)
    is_sub = F.col("formula") == "subscription"
    per_user = latest.groupBy("user_id").agg(
        F.max((is_sub & F.col("startingat").isNotNull()).cast("int")).alias("active"),
        F.max(is_sub.cast("int")).alias("any_sub"), F.min("formula").alias("latest_formula"))
    users = app_accounts.select(F.col("_id").alias("user_id")).distinct()
    out = users.join(per_user, "user_id", "left")
    status = (F.when(F.col("active") == 1, F.lit("subscriber")).when(F.col("any_sub") == 1, F.lit("former"))
              .otherwise(F.lit("lead")))
    return out.select("user_id", status.alias("status"), "latest_formula")


def subscriber_status(spark: SparkSession, root: str) -> DataFrame:
    """Each user labelled subscriber, former or lead from their highest-sequence subscription rows of any
    formula."""
    src = Sources(spark, root)
    return subscriber_status_of(src.app_accounts, src.subscription_log)


def latest_subscription_flags_of(subscription_log: DataFrame) -> DataFrame:
    """Each user's distinct formulas and start dates on the last day a version
    of theirs was received, with an active flag."""
    rows = subscription_log.select(F.col("user._id").alias("user_id"), "formula", "startingat",
                                   utc_date(F.col("_sdc_received_at")).alias("last_day")) \
        .where(F.col("user_id").isNotNull())
    last = keep_latest(rows, ["user_id"], "last_day", null_safe=False)
    return last.select("user_id", "last_day", "formula", "startingat",
                       F.col("startingat").isNotNull().alias("active")).distinct()


def latest_subscription_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each user's distinct formulas and start dates on the last day a version of theirs was received, with an
    active flag."""
    return latest_subscription_flags_of(Sources(spark, root).subscription_log)


def cancellations_of(subscription_log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every version that records a cancellation, with an admin link."""
    rows = subscription_log.where(F.col("unsubscribed.at").isNotNull())
    return rows.select(
        F.col("_id").alias("subscription_id"), F.col("_sdc_sequence").alias("sequence"),
        utc_date(F.col("unsubscribed.at")).alias("cancel_date"), F.col("unsubscribed.reason").alias("reason"),
        F.col("unsubscribed.detailedreason").alias("detailed_reason"), F.col("user.email").alias("email"),
        F.concat(F.lit(settings.link_base), F.col("_id")).alias("link"))


def cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Every version that records a cancellation, with an admin link."""
    return cancellations_of(Sources(spark, root).subscription_log)


def primary_subscription_of(subscription_log: DataFrame, as_of: dt.date,
                            settings: Settings = DEFAULTS) -> DataFrame:
    """Per user: the primary box subscription (newest active one, else newest
    cancelled one), the number of active ones, the first start and the next
    preparation and delivery dates over subscriptions of every formula."""
    v = newest_versions(subscription_log).where(F.col("user._id").isNotNull())
    tz = settings.time_zone
    today = lit_date(as_of)
    is_box = F.col("formula") == "subscription"
    active = F.col("startingat").isNotNull()
    ship = local_date(F.col("upcoming.shippingat"), tz)
    deliver = local_date(F.col("upcoming.deliveryat"), tz)
    ranked = F.when(is_box, F.struct(active.alias("active"), F.col("_sdc_sequence").alias("seq"),
                                     F.col("_id").alias("id")))
    per_user = v.groupBy(F.col("user._id").alias("user_id")).agg(
        F.max(ranked).alias("primary"),
        F.count(F.when(is_box & active, F.lit(1))).alias("active_count"),
        F.min("startingat").alias("first_start"),
        F.min(F.when(ship >= F.date_sub(today, 1), ship)).alias("next_preparation"),
        F.min(F.when(deliver >= today, deliver)).alias("next_delivery"))
    return per_user.select(
        "user_id", F.col("primary.id").alias("primary_id"), F.col("primary.active").alias("primary_active"),
        F.col("active_count").cast("bigint").alias("active_count"), "first_start", "next_preparation",
        "next_delivery")


def primary_subscription(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Per user: the primary box subscription (newest active one, else newest cancelled one), the number of
    active ones, the first start and the next preparation and delivery dates over subscriptions of every
    formula."""
    return primary_subscription_of(Sources(spark, root).subscription_log, as_of)


def monthly_states(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    """The version in force at each month start (through ``as_of``'s month),
    one row per (subscription, month).

    A version is in force from its update time until the next version's (by
    sequence); each version is expanded into the month starts it covers (a
    bounded fan-out per version, no range join)."""
    v = distinct_versions(subscription_log).select("_id", "_sdc_sequence", "updatedat", "formula", "rate",
                                                   "startingat", F.col("place._id").alias("place_id"), F.col("user._id").alias("user_id"))
    w = Window.partitionBy("_id").orderBy("_sdc_sequence")
    v = v.withColumn("valid_to", F.lead("updatedat").over(w))
    last_month = lit_date(dt.date(as_of.year, as_of.month, 1))
    day = utc_date(F.col("updatedat"))
    on_month_start = (F.trunc(day, "month") == day) & (F.col("updatedat") == F.to_timestamp(day))
    first = F.when(on_month_start, day).otherwise(F.add_months(F.trunc(day, "month"), 1))
    # Last month start strictly before valid_to (or the as_of month when open-ended).
    to_day = utc_date(F.col("valid_to"))
    to_on_start = (F.trunc(to_day, "month") == to_day) & (F.col("valid_to") == F.to_timestamp(to_day))
    last = F.when(F.col("valid_to").isNull(), last_month).otherwise(
        F.when(to_on_start, F.add_months(to_day, -1)).otherwise(F.trunc(to_day, "month")))
    last = F.least(last, last_month)
    return v.where(first <= last).select(
        "_id", "formula", "rate", "startingat", "place_id", "user_id",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def active_box_states(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    states = monthly_states(subscription_log, as_of)
    return states.where((F.col("formula") == "subscription") & F.col("startingat").isNotNull())


def active_subscriptions_monthly_of(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Box subscriptions active at the start of each month, by cadence and in
    total ('all'), rebuilt from the version log (see ``monthly_states``)."""
    active = active_box_states(subscription_log, as_of)
    tagged = active.withColumn("rate", F.explode(F.array(F.coalesce(F.col("rate"), F.lit("unknown")), F.lit("all"))))
    return tagged.groupBy("month", "rate").agg(F.countDistinct("_id").alias("active_subscriptions"))


def place_subscriber_flow_of(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Per pickup point and month start: active box subscriptions, those gained
    since the previous month start (new, restarted or moved in) and those lost
    (cancelled or moved out)."""
    last_month = lit_date(dt.date(as_of.year, as_of.month, 1))
    now = active_box_states(subscription_log, as_of).select("_id", "place_id", "month").distinct()
    before = now.select("_id", "place_id", F.add_months("month", 1).alias("month")) \
        .where(F.col("month") <= last_month)
    keys = ["_id", "place_id", "month"]
    cur = now.withColumn("is_now", F.lit(1))
    prev = before.select(*[F.col(k).alias(f"p_{k}") for k in keys], F.lit(1).alias("was"))
    both = cur.join(prev, [cur[k].eqNullSafe(prev[f"p_{k}"]) for k in keys], "full").select(
        *[F.coalesce(F.col(k), F.col(f"p_{k}")).alias(k) for k in keys], "is_now", "was")
    return both.groupBy("place_id", "month").agg(
        F.count("is_now").alias("active"),
        F.count(F.when(F.col("is_now").isNotNull() & F.col("was").isNull(), F.lit(1))).alias("gained"),
        F.count(F.when(F.col("is_now").isNull() & F.col("was").isNotNull(), F.lit(1))).alias("lost"))


def place_subscriber_flow(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Active, gained and lost box subscriptions per pickup point and month start."""
    return place_subscriber_flow_of(Sources(spark, root).subscription_log, as_of)


def active_subscriptions_monthly(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Box subscriptions active at each month start, by cadence and in total."""
    return active_subscriptions_monthly_of(Sources(spark, root).subscription_log, as_of)
