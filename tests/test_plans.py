"""Checks on the physical plans the jobs produce."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tideline.plans.customers import profiles
from tideline.plans.finance import charges
from tideline.plans.orders import reports
from tideline.plans.orders.allocation import revenue_allocation
from tideline.plans.retention import history
from tideline.plans.web import events, funnels

JOBS = [revenue_allocation, reports.daily_revenue, reports.regional_revenue, history.customer_order_history,
        charges.charge_classification, charges.payment_customer_kpis, events.event_reach, events.interaction_funnel,
        funnels.step_funnels, profiles.customer_360]


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python_udf(spark, root, job):
    plan = formatted(job(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan


def test_event_day_range_reaches_the_parquet_scan(spark, root):
    plan = formatted(events.daily_visitors(spark, root))
    pushed = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(event_date,20220101)" in pushed and "LessThanOrEqual(event_date,20241231)" in pushed
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas == ["struct<event_date:string,user_pseudo_id:string>"]


def test_unused_line_fields_are_not_read(spark, root):
    plan = formatted(revenue_allocation(spark, root))
    for read in re.findall(r"ReadSchema: (.*)", plan):
        assert "refundeditems" not in read


def test_history_has_no_self_join_on_users(spark, root):
    plan = formatted(history.customer_order_history(spark, root))
    assert "Window" in plan
    assert not re.search(r"Join .*\n.*Join condition: \(.*sale_date.* [<>]", plan)


def test_wide_reach_equals_long_reach(spark, root):
    ev = events.events(spark, root)
    names = ["page_view", "session_start", "signIn", "never_seen"]
    wide = events.event_reach_wide_of(ev, names)
    long = events.event_reach_of(ev)
    for n in names[:-1]:
        a = wide.where(F.col(n) > 0).agg(F.sum(n)).first()[0]
        b = long.where(F.col("event_name") == n).agg(F.sum("visitors")).first()[0]
        assert a == b
    assert wide.agg(F.max("never_seen")).first()[0] == 0
    assert wide.count() == ev.select(*events.GROUP).distinct().count()
