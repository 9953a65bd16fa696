"""Demand forecasts and the live delivery plan.  Orders in hand-built rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_streaming import split_source, stop_after_first_batch
from tideline.plans import streaming_sql
from tideline.plans.supply import demand
from tideline.sources.schemas import schema
from tideline.sources.sinks import read_table
from tideline.streaming import deliveries

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_are_closer_than_repeating_the_last_week(spark, folder):
    weekly = {(r.product_id, r.week_start): r.units for r in demand.weekly_units_of(
        spark.read.parquet(f"{data_dir(folder)}/sale_docs.parquet"), demand.AS_OF).collect()}
    found = demand.product_demand_forecast(spark, data_dir(folder)).collect()
    week = dt.timedelta(weeks=1)
    past = [r for r in found if r.units is not None]
    assert len({(r.product_id, r.week_start) for r in found}) == len(found)
    assert all(r.forecast is not None and r.forecast >= 0 for r in found)
    assert all(r.units == weekly.get((r.product_id, r.week_start), 0) for r in past)
    wanted = {(p, demand.AS_OF - week * i) for i in range(1, 13) for p, sold in weekly if sold < demand.AS_OF - week * i}
    assert {(r.product_id, r.week_start) for r in past} == wanted
    coming = {(p, demand.AS_OF + week * i) for i in range(4) for p, _ in weekly}
    assert {(r.product_id, r.week_start) for r in found if r.units is None} == coming
    error = sum(abs(r.forecast - r.units) for r in past)
    assert error <= sum(abs(weekly.get((r.product_id, r.week_start - week), 0) - r.units) for r in past)


def test_a_forecast_never_sees_its_own_week_or_later_ones(spark):
    monday = dt.date(2024, 9, 2)
    rows = [(product, monday - dt.timedelta(weeks=i), (i * 7 + len(product)) % 5) for product in ("a", "bb") for i in range(1, 40)]
    rows += [("new", dt.date(2024, 9, 2), 3)]
    changed = [(p, w, 1000 if w >= monday - dt.timedelta(weeks=4) else units) for p, w, units in rows]
    as_of, tables = dt.date(2024, 9, 4), []
    for own in (rows, changed):
        weekly = spark.createDataFrame(own, "product_id string, week_start date, units long")
        tables.append({(r.product_id, r.week_start): r.forecast for r in demand.product_demand_forecast_of(weekly, as_of).collect()})
    assert {w for p, w in tables[0] if p == "new"} == {dt.date(2024, 9, 9) + dt.timedelta(weeks=i) for i in range(4)}
    before = [key for key in tables[0] if key[1] <= monday - dt.timedelta(weeks=4)]
    assert len(before) == 18 and all(tables[0][key] == tables[1][key] for key in before)
    assert any(tables[0][key] != tables[1][key] for key in tables[0])


def test_live_plan_equals_batch_result_after_a_restart(spark, root, duck, tmp_path):
    folder, target, checkpoint = (str(tmp_path / name) for name in ("src", "out", "checkpoint"))
    split_source(spark, root, "sale_docs", folder, 6)
    query = deliveries.live_delivery_plan_query(spark, folder, target, checkpoint, "1 second", 2, available_now=False)
    stop_after_first_batch(query)
    deliveries.live_delivery_plan_query(spark, folder, target, checkpoint, max_files_per_trigger=2)
    assert_same_rows(read_table(spark, target), duck.sql(streaming_sql("live_delivery_plan")))


def test_live_plan_of_odd_rows(spark, odd_root, odd_duck):
    assert_same_rows(deliveries.live_delivery_plan(spark, odd_root), odd_duck.sql(streaming_sql("live_delivery_plan")))


def test_newer_versions_replace_older_ones(spark, tmp_path):
    def order(name, version, day, place, channel="combo", status="paid"):
        return {"_id": name, "channel": channel, "createdat": dt.datetime(2024, 1, 1, tzinfo=UTC),
                "updatedat": dt.datetime(2024, 1, version, tzinfo=UTC), "payment": {"status": status},
                "delivery": {"shippingat": day and dt.datetime(2024, 2, day, tzinfo=UTC), "place": {"_id": place}}}

    source, target, checkpoint = (str(tmp_path / name) for name in ("src", "out", "checkpoint"))
    steps = [
        ([order("a", 2, 5, "x"), order("b", 1, 5, "x", "shop", None), order("c", 1, None, None)],
         {(5, "x", 1, 1), (None, None, 1, 0)}),
        # An older version comes late, another order moves, and rows repeat.
        ([order("a", 1, 9, "y"), order("b", 3, 6, "x", "shop"), order("b", 3, 6, "x", "shop"), order("d", 1, 6, "x", "other")],
         {(5, "x", 1, 0), (6, "x", 0, 1), (None, None, 1, 0)}),
        ([order("a", 3, 5, "x", status="refunded"), order("c", 2, None, "z")], {(6, "x", 0, 1), (None, "z", 1, 0)}),
    ]
    for rows, wanted in steps:
        spark.createDataFrame(rows, schema("sale_docs")).coalesce(1).write.mode("append").parquet(os.path.join(source, "sale_docs.parquet"))
        deliveries.live_delivery_plan_query(spark, source, target, checkpoint)
        found = read_table(spark, target).select(F.dayofmonth("shipping_date"), "place_id", "box_orders", "shop_orders")
        assert {tuple(r) for r in found.collect()} == wanted


def test_newest_versions_are_kept_without_a_python_call_per_order(spark, root, tmp_path):
    target, checkpoint = (str(tmp_path / name) for name in ("out", "checkpoint"))
    query = deliveries.live_delivery_plan_query(spark, root, target, checkpoint)
    assert {state["operatorName"] for run in query.recentProgress for state in run["stateOperators"]} == {"stateStoreSave"}
