"""The web event table and the measures computed from it.

Both export feeds (daily and intraday) are loaded for a day range, unioned and
not de-duplicated.  A visitor is ``user_pseudo_id``; a channel is the traffic
source's name, source and medium.  Distinct counts of visitors are computed by
first reducing to distinct (group, visitor) pairs, which Spark combines
map-side, so a robot visitor firing millions of events costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import parse_yyyymmdd
from tideline.functions.nested import param_int, param_string
from tideline.session import tables_dir
from tideline.settings import DEFAULTS
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_table

GROUP = ["event_day", "device_category", "traffic_name", "traffic_source", "traffic_medium"]

EVENT_COLUMNS = ["event_day", "event_timestamp", "event_name", "user_pseudo_id", "user_id", "device_category",
                 "traffic_name", "traffic_source", "traffic_medium", "event_params", "transaction_id",
                 "purchase_revenue", "items", "feed"]


def _yyyymmdd(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def load_events(web_events: DataFrame, start: dt.date = DEFAULTS.events_start,
                as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Events of both feeds dated from ``start`` through the day before ``as_of``.

    The range is first applied to the raw ``yyyyMMdd`` text, which orders like
    the date, so the Parquet reader can skip row groups; rows whose text is not
    a date are then dropped."""
    last = as_of - dt.timedelta(days=1)
    rows = web_events.where(F.col("event_date").between(_yyyymmdd(start), _yyyymmdd(last)))
    rows = rows.withColumn("event_day", parse_yyyymmdd(F.col("event_date"))).where(F.col("event_day").isNotNull())
    return rows.select(
        "event_day", "event_timestamp", "event_name", "user_pseudo_id", "user_id",
        F.col("device.category").alias("device_category"), F.col("traffic_source.name").alias("traffic_name"),
        F.col("traffic_source.source").alias("traffic_source"), F.col("traffic_source.medium").alias("traffic_medium"),
        "event_params", F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"), "items", "feed")


def events(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
           as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Events dated from ``start`` through the day before ``as_of``."""
    return load_events(Sources(spark, root).web_events, start, as_of)


def publish_events(events_df: DataFrame, target: str, files_per_day: int = 4) -> str:
    """Write the event table partitioned by day as a new version of
    ``<target>/web_events`` (readers take the latest); returns its path.

    Rows are spread over ``files_per_day`` writer tasks per day by a hash of
    the visitor and timestamp, so a busy day (or a robot visitor) is written
    by several tasks and no file grows with the whole day."""
    salt = F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(files_per_day))
    return write_table(events_df.repartition("event_day", salt), f"{target}/web_events", partition_by="event_day")


def web_events_refresh(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                       as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Rebuild the stored event table for the day range and return it."""
    path = publish_events(load_events(Sources(spark, root).web_events, start, as_of), tables_dir(spark, root))
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


PARAM_KEYS_STRING = ("page_location", "page_title", "checkout_category", "event_action", "event_label",
                     "subscription_rate", "transaction_id", "user_type", "medium", "campaign", "source",
                     "session_engaged")


def event_param_columns_of(web_events: DataFrame) -> DataFrame:
    """Every event row with one typed column per known parameter key."""
    p = F.col("event_params")
    return web_events.select(
        parse_yyyymmdd(F.col("event_date")).alias("event_day"), "event_timestamp", "event_name", "user_pseudo_id",
        "feed", param_int(p, "ga_session_id").alias("ga_session_id"),
        *[param_string(p, k).alias(k) for k in PARAM_KEYS_STRING])


def event_param_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with one typed column per known parameter key."""
    return event_param_columns_of(Sources(spark, root).web_events)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys], *[c for c in right.columns if c not in keys],
                         *[left[c] for c in left.columns if c not in keys])


def daily_visitors_of(ev: DataFrame) -> DataFrame:
    return ev.groupBy("event_day").agg(F.countDistinct("user_pseudo_id").alias("visitors"))


def daily_visitors(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                   as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct visitors per event day."""
    return daily_visitors_of(events(spark, root, start, as_of))


def event_reach_of(ev: DataFrame) -> DataFrame:
    """Distinct visitors per group and event name, with the group's total."""
    pairs = ev.select(*GROUP, "event_name", "user_pseudo_id").distinct()
    per_name = pairs.groupBy(*GROUP, "event_name").agg(F.count(F.lit(1)).alias("visitors"))
    totals = pairs.select(*GROUP, "user_pseudo_id").distinct().groupBy(*GROUP) \
        .agg(F.count(F.lit(1)).alias("total_visitors"))
    out = _null_safe_join(per_name, totals, GROUP)
    return out.select(*GROUP, "event_name", "visitors", "total_visitors")


def event_reach(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct visitors per group and event name, with the group's total."""
    return event_reach_of(events(spark, root, start, as_of))


def approx_daily_reach_of(ev: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Approximate distinct visitors per group, from sketches merged across tasks.

    Small groups are stored as lists and counted almost exactly; large ones have about
    1.6 % relative standard error by default."""
    return ev.groupBy(*GROUP).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", log_buckets)), F.lit(0))
        .cast("double").alias("visitors_estimate"))


def approx_daily_reach(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                       as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Approximate distinct visitors per group, from sketches merged across tasks."""
    return approx_daily_reach_of(events(spark, root, start, as_of))


INTERACTION_EVENTS = ("first_visit", "session_start", "screenInteraction", "view_search_results", "add_to_cart",
                      "remove_from_cart", "purchase")
CHECKOUT_CATEGORIES = ("subscriptionFunnel", "outsideFunnel", "shopFunnel")
CATEGORY_ACTIONS = (("subscriptionFunnel", ("searchPlace", "selectPlace", "viewPlace", "allergies", "quantity",
                                            "rate", "login")),
                    ("outsideFunnel", ("searchPlace", "viewPlace", "selectPlace", "login")))


def interaction_measures() -> list[tuple[str, Column]]:
    name = F.col("event_name")
    category = param_string(F.col("event_params"), "checkout_category")
    action = param_string(F.col("event_params"), "event_action")
    inside = name == "screenInteraction"
    out = [(e, name == e) for e in INTERACTION_EVENTS]
    out += [(c, inside & (category == c)) for c in CHECKOUT_CATEGORIES]
    out += [(f"{c}/{a}", inside & (category == c) & (action == a)) for c, acts in CATEGORY_ACTIONS for a in acts]
    return out


def interaction_funnel_of(ev: DataFrame) -> DataFrame:
    """Visitors per group for each key event name, checkout category and
    category/action pair; every group gets every measure (0 when none)."""
    measures = interaction_measures()
    # NULL slots are dropped before the explode, so an event yields only the
    # few measures it matches.
    tagged = ev.select(*GROUP, "user_pseudo_id",
                       F.explode(F.array_compact(F.array(*[F.when(c, F.lit(m)) for m, c in measures])))
                       .alias("measure"))
    counts = tagged.distinct().groupBy(*GROUP, "measure").agg(F.count(F.lit(1)).alias("visitors"))
    grid = ev.select(*GROUP).distinct().select(*GROUP, F.explode(F.array(*[F.lit(m) for m, _ in measures]))
                                               .alias("measure"))
    out = _null_safe_join(grid, counts, GROUP + ["measure"])
    return out.select(*GROUP, "measure", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"))


def interaction_funnel(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                       as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Visitors per group for each key event name, checkout category and category/action pair; every group gets
    every measure (0 when none)."""
    return interaction_funnel_of(events(spark, root, start, as_of))


def landing_pages_of(ev: DataFrame) -> DataFrame:
    p = F.col("event_params")
    return ev.where(F.col("event_name") == "session_start").select(
        "event_day", "event_timestamp", "user_pseudo_id", param_int(p, "ga_session_id").alias("session_id"),
        "device_category", "traffic_source", "traffic_medium",
        F.lower(param_string(p, "page_location")).alias("landing_url"))


def landing_pages(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                  as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Each session start with its session id and lower-cased landing URL."""
    return landing_pages_of(events(spark, root, start, as_of))


def page_views_of(ev: DataFrame) -> DataFrame:
    p = F.col("event_params")
    views = ev.where(F.col("event_name") == "page_view").select(
        *GROUP, F.lower(param_string(p, "page_location")).alias("url"), param_string(p, "page_title").alias("title"))
    return views.groupBy(*GROUP, "url", "title").agg(F.count(F.lit(1)).alias("views"))


def page_views(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
               as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Page view counts per day, device, channel, lower-cased URL and title."""
    return page_views_of(events(spark, root, start, as_of))


SIGNED_IN_EVENTS = ("signUp", "signIn", "signInCheck")


def identified_traffic_of(ev: DataFrame) -> DataFrame:
    """Sessions per group: all, signed-in, of subscribers and of leads (by id alone)."""
    p = F.col("event_params")
    rows = ev.select(*GROUP, "event_name", param_int(p, "ga_session_id").alias("session"),
                     param_string(p, "user_type").alias("user_type"))
    out = rows.groupBy(*GROUP).agg(
        F.countDistinct("session").alias("sessions"),
        F.countDistinct(F.when(F.col("event_name").isin(*SIGNED_IN_EVENTS), F.col("session"))).alias("connected"),
        F.countDistinct(F.when(F.col("user_type") == "subscriber", F.col("session"))).alias("subscriber_sessions"),
        F.countDistinct(F.when(F.col("user_type") == "lead", F.col("session"))).alias("lead_sessions"))
    return out.withColumn("not_connected", F.col("sessions") - F.col("connected"))


def identified_traffic(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                       as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Sessions per group: all, signed-in, of subscribers and of leads (by id alone)."""
    return identified_traffic_of(events(spark, root, start, as_of))


SESSION_FLAGS = ("screenInteraction", "signInCheck", "orderComplete", "checkout", "add_to_cart", "purchase",
                 "first_visit", "session_start", "signUp", "signIn")


def acquisition_channels_of(ev: DataFrame) -> DataFrame:
    """Per session: greatest campaign tags and engagement, and whether it saw
    each of ten events; then per day, device, channel and tags: sessions,
    visitors, users, engaged sessions and sessions per event."""
    p = F.col("event_params")
    rows = ev.select("event_day", "device_category", "traffic_name", "traffic_source", "traffic_medium",
                     "user_id", "user_pseudo_id", param_int(p, "ga_session_id").alias("session_id"),
                     F.lower(param_string(p, "medium")).alias("medium"),
                     F.lower(param_string(p, "campaign")).alias("campaign"),
                     F.lower(param_string(p, "source")).alias("source"),
                     param_string(p, "session_engaged").alias("session_engaged"), "event_name")
    session_keys = GROUP + ["user_id", "user_pseudo_id", "session_id"]
    flag = {e: F.max(((F.col("event_name") == e) & F.col("session_id").isNotNull()).cast("int")).alias(e)
            for e in SESSION_FLAGS}
    sessions = rows.groupBy(*session_keys).agg(
        F.max("medium").alias("medium"), F.max("campaign").alias("campaign"), F.max("source").alias("source"),
        F.max("session_engaged").alias("session_engaged"), *flag.values())
    tags = ["event_day", "device_category", "medium", "campaign", "source", "traffic_name", "traffic_source",
            "traffic_medium"]
    return sessions.groupBy(*tags).agg(
        F.countDistinct("session_id").alias("sessions"), F.countDistinct("user_pseudo_id").alias("visitors"),
        F.countDistinct("user_id").alias("users"),
        F.sum(F.col("session_engaged").try_cast("int")).alias("engaged_sessions"),
        *[F.sum(e).alias(f"sessions_{e}") for e in SESSION_FLAGS])


def acquisition_channels(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                         as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Per session: greatest campaign tags and engagement, and whether it saw each of ten events; then per day,
    device, channel and tags: sessions, visitors, users, engaged sessions and sessions per event."""
    return acquisition_channels_of(events(spark, root, start, as_of))


CHECKOUT_EVENTS = ("screenInteraction", "orderComplete", "addToCart", "checkout")


def checkout_steps_of(ev: DataFrame) -> DataFrame:
    p = F.col("event_params")
    return ev.where(F.col("event_name").isin(*CHECKOUT_EVENTS)).select(
        *GROUP, "user_pseudo_id", param_string(p, "checkout_category").alias("checkout_category"),
        param_string(p, "event_action").alias("event_action"), param_string(p, "event_label").alias("event_label"),
        param_string(p, "subscription_rate").alias("subscription_rate")).distinct()


def checkout_steps(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                   as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct checkout interactions: day, device, channel, visitor, category, action, label and cadence."""
    return checkout_steps_of(events(spark, root, start, as_of))


def web_transactions_of(ev: DataFrame) -> DataFrame:
    p = F.col("event_params")
    rows = ev.where(F.col("event_name") == "purchase").select(
        "event_day", "user_pseudo_id", param_int(p, "ga_session_id").alias("session_id"),
        F.coalesce(F.col("transaction_id"), param_string(p, "transaction_id")).alias("transaction_id"),
        F.explode("items.item_id").alias("item_id"), F.col("purchase_revenue").alias("revenue"))
    return rows.distinct()


def web_transactions(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                     as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Distinct purchase events per item with transaction id, session and revenue."""
    return web_transactions_of(events(spark, root, start, as_of))


def event_reach_wide_of(ev: DataFrame, names: list[str]) -> DataFrame:
    """Wide layout of ``event_reach``: one column of distinct visitors per event
    name of ``names`` (0 when absent) and the group's total.  The names are
    given, so the schema does not depend on the data and no pass over the
    data is needed to find them."""
    pairs = ev.where(F.col("event_name").isin(*names)).select(*GROUP, "event_name", "user_pseudo_id").distinct()
    wide = pairs.groupBy(*GROUP).pivot("event_name", names).agg(F.count(F.lit(1)))
    totals = ev.select(*GROUP, "user_pseudo_id").distinct().groupBy(*GROUP) \
        .agg(F.count(F.lit(1)).alias("total_visitors"))
    out = _null_safe_join(totals, wide, GROUP)
    return out.select(*GROUP, *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names],
                      "total_visitors")
