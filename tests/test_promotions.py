import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tideline.plans import reference_sql
from tideline.plans.finance import promotions, reconciliation
from tideline.plans.finance.charges import charge_components
from tideline.plans.orders.allocation import revenue_allocation
from tideline.plans.places import performance
from tideline.sources.schemas import schema


def test_only_valid_discounts_count(spark):
    # Made-up customers.
    rows = [{"id": f"c{i}", "object": kind, "discount": {"coupon": {"id": "k", "valid": valid, "percent_off": 10.0}}}
            for i, (kind, valid) in enumerate([("customer", True), ("customer", False), ("customer", None), ("subscription", True)])]
    found = promotions.active_discounts_of(spark.createDataFrame(rows * 2, schema("provider_objects"))).collect()
    assert [(r.customer, r.percent_off) for r in found] == [("c0", 10.0)]


def test_reconciliation_keeps_both_sides(spark, root):
    rec = reconciliation.revenue_reconciliation(spark, root)
    comps = charge_components(spark, root)
    provider = comps.agg(F.sum("amount_cents")).first()[0]
    got = rec.agg(F.sum(F.col("provider_before_cents") + F.col("provider_after_cents"))).first()[0]
    assert got == provider
    app = revenue_allocation(spark, root).agg(F.sum("amount_cents")).first()[0]
    assert rec.agg(F.sum("app_cents")).first()[0] == app


def test_place_performance_excludes_home_delivery(spark, root):
    perf = performance.place_performance(spark, root)
    assert perf.where(F.col("name").contains("Livraison")).count() == 0
    assert perf.select("place_id").distinct().count() == perf.count()


def test_coupon_effectiveness_matches_reference_sql(spark, root, duck):
    assert_same_rows(promotions.coupon_effectiveness(spark, root),
                     duck.sql(reference_sql("finance", "coupon_effectiveness")))


def test_coupon_effectiveness_on_odd_rows(spark, odd_root, odd_duck):
    assert_same_rows(promotions.coupon_effectiveness(spark, odd_root),
                     odd_duck.sql(reference_sql("finance", "coupon_effectiveness")))
