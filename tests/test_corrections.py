"""Edge cases of single rules, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from tideline.functions.numbers import decimal_text
from tideline.plans.customers.profiles import french_date
from tideline.plans.places import performance
from tideline.plans.retention import churn, history
from tideline.plans.web import events, funnels
from tideline.sources import sinks
from tideline.sources.readers import Sources


def test_events_after_the_default_range_count_with_a_later_date(spark, root, tmp_path):
    one = Sources(spark, root).web_events.where("event_name = 'session_start'").limit(1)
    late = one.withColumn("event_date", F.lit("20250105"))
    late.write.parquet(str(tmp_path / "web_events.parquet"))
    for job in (events.daily_visitors, events.event_reach, events.landing_pages, events.acquisition_channels):
        assert job(spark, str(tmp_path), as_of=dt.date(2025, 1, 10)).count() == 1
        assert job(spark, str(tmp_path), as_of=dt.date(2025, 1, 5)).count() == 0


def test_only_exact_step_labels_count(spark):
    labels = ["step1", "step01", "Step1", "step99999999999", "step11", None]
    steps = spark.createDataFrame([("shopFunnel", "x", label) for label in labels],
                                  "checkout_category string, event_action string, event_label string")
    assert [(r.funnel, r.step) for r in funnels.step_of(steps).collect()] == [("shopFunnel", 1)]


def test_channel_funnels_agree_with_the_daily_ones_in_their_steps(spark, root):
    found = funnels.funnels_by_channel(spark, root)
    steps = {(r.funnel, r.step) for r in found.select("funnel", "step").distinct().collect()}
    assert steps == {(f, s) for f in funnels.CHANNEL_FUNNELS for s in funnels.FUNNELS[f]}
    assert found.where("visitors > 0").count() > 0


def test_texts_of_small_numbers_and_missing_dates(spark):
    rows = spark.createDataFrame([(-0.0004, None), (48.85, dt.date(2024, 1, 2))], "x double, d date")
    found = [tuple(r) for r in rows.select(decimal_text(F.col("x")), french_date(F.col("d"))).collect()]
    assert found == [("-0.0004", None), ("48.85", "mardi 2 janvier 2024")]


def test_an_order_ninety_days_ago_is_not_recent(spark):
    base = dict(orders=2, stripe_subscription_id=None, sub_before=0, revenue_total=5000, aov=2500.0, revenue_box=0,
                revenue_shop=5000, box_nth=None, box_nth_sum=0, prev_shop_date=None, prev_box_date=None)
    as_of = dt.date(2024, 12, 31)
    rows = [Row(days=d, prev_order_date=as_of - dt.timedelta(days=d), **base) for d in (89, 90)]
    schema = ("days int, prev_order_date date, orders int, stripe_subscription_id string, sub_before int, "
              "revenue_total long, aov double, revenue_box long, revenue_shop long, box_nth int, box_nth_sum int, "
              "prev_shop_date date, prev_box_date date")
    found = {r.days: r.phase for r in spark.createDataFrame([tuple(r) for r in rows], schema).withColumn(
        "phase", history.phase_column(as_of)).collect()}
    assert found == {89: "shop_customer", 90: "other"}


def test_a_later_cancellation_leaves_earlier_months_alone(spark, root):
    log = Sources(spark, root).subscription_log
    early = churn.subscribers_by_month(log.where("updatedat < '2023-06-01'"), dt.date(2023, 5, 1))
    full = churn.subscribers_by_month(log, dt.date(2025, 1, 1)).where("snapshot <= '2023-05-01'")
    assert early.count() > 0 and early.exceptAll(full).isEmpty() and full.exceptAll(early).isEmpty()


def test_a_stopped_first_append_can_be_repeated(spark, tmp_path):
    table = tmp_path / "snapshots"
    (table / "_temporary").mkdir(parents=True)
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "day date, n int")
    assert sinks.append_incremental(rows, str(table), "day") is None
    assert spark.read.parquet(str(table)).count() == 1


def test_a_batch_stopped_half_way_is_written_again(spark, tmp_path):
    table = tmp_path / "live"
    (table / "version=000000000003-0000").mkdir(parents=True)
    assert sinks.write_batch(spark.range(2), str(table), 3).endswith("-0001")
    assert sinks.write_batch(spark.range(2), str(table), 3) is None


def test_place_capacity_against_sql(spark, duck, root):
    found = performance.place_capacity(spark, root)
    expected = duck.sql(f"""
        WITH o AS (SELECT * FROM sale_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC) = 1)
        SELECT count(*), sum(n) FROM (
            SELECT count(*) AS n FROM o WHERE channel = 'combo' AND coalesce(payment.status, 'paid') = 'paid'
              AND delivery.place._id IS NOT NULL AND delivery.deliveryat IS NOT NULL
            GROUP BY delivery.place._id, CAST(delivery.deliveryat AS DATE))""").fetchall()[0]
    assert tuple(found.agg(F.count("*"), F.sum("boxes")).first()) == tuple(map(int, expected))
    assert found.where("free_boxes <> coalesce(storage_capacity, 0) + coalesce(icebox_capacity, 0) - boxes").isEmpty()
