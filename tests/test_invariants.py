import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.plans.finance import ledger
from tideline.plans.finance.charges import charge_cohort_retention
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.retention import cohorts, history
from tideline.sources.readers import read_source
from tests.compare import assert_same_rows


class _Rel:
    def __init__(self, sdf):
        self._pdf = sdf.toPandas()

    def df(self):
        return self._pdf


def _scrambled(spark, root, name, parts):
    return read_source(spark, root, name).withColumn("_k", F.rand(seed=parts)).orderBy("_k").drop("_k") \
        .repartition(parts)


@pytest.mark.parametrize("job", ["allocation", "history", "ledger"])
def test_results_do_not_depend_on_partitions_or_row_order(spark, root, job):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        if job == "allocation":
            out = allocate(newest_items(_scrambled(spark, root, "sale_docs", parts)))
            return out.select("order_id", "sale_type", "amount_cents", "order_total")
        if job == "history":
            out = history.order_history(allocate(newest_items(_scrambled(spark, root, "sale_docs", parts))))
            return out.select("order_id", "sale_type", *history.HISTORY_COLUMNS)
        return ledger.daily_balance_of(_scrambled(spark, root, "ledger_entries", parts))
    try:
        one = _Rel(run(1))
        assert_same_rows(run(7), one)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_box_and_addon_add_up_to_the_order_total(spark, root):
    alloc = allocate(newest_items(read_source(spark, root, "sale_docs")))
    per = alloc.groupBy("order_id").agg(
        F.sum(F.when(F.col("sale_type").isin("box", "addon"), F.col("amount_cents"))).alias("parts"),
        F.max(F.when(F.col("sale_type") == "addon", F.lit(1))).alias("has_addon"), F.max("total_ttc").alias("total"))
    bad = per.where((F.col("has_addon") == 1) & F.col("total").isNotNull() & (F.col("parts") != F.col("total")))
    assert per.where(F.col("has_addon") == 1).count() > 0
    assert bad.count() == 0


def test_month_zero_ratio_is_one(spark, root):
    for table in (cohorts.order_cohort_retention(spark, root), charge_cohort_retention(spark, root)):
        assert table.where((F.col("month_index") == 0) & (F.col("ratio") != 1.0)).count() == 0
        assert table.where(F.col("month_index") < 0).count() == 0


def test_ledger_buckets_split_the_days_net(spark, root):
    entries = ledger.dated_entries(read_source(spark, root, "ledger_entries"))
    daily = ledger.daily_balance_of(read_source(spark, root, "ledger_entries"))
    totals = entries.groupBy("day", "currency").agg(F.sum("net").alias("net"))
    joined = daily.join(totals, ["day", "currency"])
    assert joined.where(F.col("payouts") + F.col("net_transactions") != F.col("net")).count() == 0
    parts = (F.col("payments") + F.col("refunds") + F.col("transfers") + F.col("chargeback_withdrawals")
             + F.col("chargeback_reversals") + F.col("other_adjustments") + F.col("other_transactions"))
    no_blank_adjustments = entries.where((F.col("type") == "adjustment") & F.col("description").isNull()) \
        .select("day", "currency").distinct()
    clean = joined.join(no_blank_adjustments, ["day", "currency"], "left_anti")
    assert clean.where(parts != F.col("net_transactions")).count() == 0


def test_snapshot_counts_are_consistent(spark, root):
    alloc = history.dated_allocation(allocate(newest_items(read_source(spark, root, "sale_docs"))))
    row = cohorts.returning_snapshot_row(alloc, dt.date(2024, 7, 15)).first()
    assert 0 <= row.returning_customers <= row.last_month_customers
