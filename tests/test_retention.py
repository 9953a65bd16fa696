import datetime as dt

import pytest
from pyspark.sql import functions as F
from tideline.plans.retention import cohorts, history
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.sources.readers import Sources

JOBS = {
    "customer_order_history": history.customer_order_history,
    "order_cohort_retention": cohorts.order_cohort_retention,
    "cohort_sales": cohorts.cohort_sales,
    "monthly_retention_ltv": cohorts.monthly_retention_ltv,
    "daily_acquisition": cohorts.daily_acquisition,
    "daily_subscriber_mix": cohorts.daily_subscriber_mix,
    "returning_snapshot_append": cohorts.returning_snapshot_append,
}


def test_history_ties_share_the_day(spark):
    # One user's orders: 10 on 1 Jan, 20 and 30 on 5 Jan (shipping dates are the day before).
    rows = [("o1", "shop", "u", dt.date(2022, 12, 31), 1000, None, None),
            ("o2", "shop", "u", dt.date(2023, 1, 4), 2000, None, None),
            ("o3", "shop", "u", dt.date(2023, 1, 4), 3000, None, None)]
    df = spark.createDataFrame(rows, "order_id string, sale_type string, user_id string, shipping_date date, "
                                     "amount_cents long, box_nth long, stripe_subscription_id string")
    got = {r.order_id: r for r in history.order_history(df).collect()}
    assert got["o2"].prev_order_date == dt.date(2023, 1, 1)
    assert got["o3"].revenue_total == 6000 and got["o3"].orders == 3
    assert got["o1"].prev_order_date is None and got["o1"].orders == 1


def test_phases_are_labelled(spark, root):
    phases = history.transaction_phases(spark, root)
    labels = {r.phase for r in phases.select("phase").distinct().collect()}
    assert labels <= set(history.PHASES) and None not in labels
    firsts = phases.where(F.col("orders") == 1).where(F.col("phase") == "first_purchase").count()
    assert firsts > 0


def test_snapshot_appends_once_per_run_date(spark, root, tmp_path):
    alloc = history.dated_allocation(allocate(newest_items(Sources(spark, root).sale_docs)))
    path = str(tmp_path / "snap")
    cohorts.append_returning_snapshot(spark, alloc, dt.date(2024, 6, 15), path)
    again = cohorts.append_returning_snapshot(spark, alloc, dt.date(2024, 6, 15), path)
    assert again.count() == 1
    older = cohorts.append_returning_snapshot(spark, alloc, dt.date(2024, 6, 1), path)
    assert older.count() == 1
    later = cohorts.append_returning_snapshot(spark, alloc, dt.date(2024, 7, 2), path)
    assert sorted(str(r.run_date) for r in later.collect()) == ["2024-06-15", "2024-07-02"]
