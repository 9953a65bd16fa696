import pytest
from pyspark.sql import functions as F

from tideline.plans import reference_sql
from tideline.plans.web import events, funnels
from tests.compare import assert_same_rows

JOBS = {
    "web_events_refresh": events.web_events_refresh,
    "event_param_columns": events.event_param_columns,
    "daily_visitors": events.daily_visitors,
    "event_reach": events.event_reach,
    "interaction_funnel": events.interaction_funnel,
    "landing_pages": events.landing_pages,
    "page_views": events.page_views,
    "identified_traffic": events.identified_traffic,
    "checkout_steps": events.checkout_steps,
    "step_funnels": funnels.step_funnels,
    "shop_funnel_by_channel": funnels.shop_funnel_by_channel,
    "web_transactions": events.web_transactions,
}


def _comparable(df):
    # Arrays of structs are compared through their JSON text.
    return df.select(*[F.to_json(c, {"ignoreNullFields": "false"}).alias(c) if c in ("event_params", "items") else F.col(c) for c in df.columns])


def test_approximate_reach_is_within_ten_percent(spark, root):
    ev = events.events(spark, root)
    exact = ev.groupBy(*events.GROUP).agg(F.countDistinct("user_pseudo_id").alias("exact"))
    approx = events.approx_daily_reach_of(ev)
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in events.GROUP], "full")
    assert joined.where(F.col("exact").isNull() | F.col("visitors_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("visitors_estimate") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_step_two_without_step_one(spark):
    # A made-up visitor fires shop step 2 twice and never step 1.
    rows = [("2024-01-01", "mobile", None, None, None, "v1", "shopFunnel", "click", "step2", None)] * 2
    df = spark.createDataFrame(rows, "event_day string, device_category string, traffic_name string, "
                                     "traffic_source string, traffic_medium string, user_pseudo_id string, "
                                     "checkout_category string, event_action string, event_label string, "
                                     "subscription_rate string")
    got = {(r.funnel, r.step): r.visitors for r in funnels.step_funnels_of(df).collect()}
    assert got[("shopFunnel", 1)] == 0 and got[("shopFunnel", 2)] == 1
    assert len(got) == sum(len(s) for s in funnels.FUNNELS.values())


def test_acquisition_channels_match_reference_sql(spark, root, duck):
    assert_same_rows(events.acquisition_channels(spark, root), duck.sql(reference_sql("web", "acquisition_channels")))


def test_acquisition_channels_on_odd_rows(spark, odd_root, odd_duck):
    assert_same_rows(events.acquisition_channels(spark, odd_root),
                     odd_duck.sql(reference_sql("web", "acquisition_channels")))
