import pytest
from pyspark.sql import functions as F
from tideline.plans.finance import charges, invoices, ledger

JOBS = {
    "live_invoice_items": invoices.live_invoice_items,
    "daily_coupons": invoices.daily_coupons,
    "customer_coupons": invoices.customer_coupons,
    "coupon_sales": invoices.coupon_sales,
    "charge_promotions": invoices.charge_promotions,
    "charge_classification": charges.charge_classification,
    "charge_components": charges.charge_components,
    "period_payments": charges.period_payments,
    "place_payments": charges.place_payments,
    "new_vs_returning": charges.new_vs_returning,
    "coupon_refund_daily": charges.coupon_refund_daily,
    "payment_customer_kpis": charges.payment_customer_kpis,
    "charge_intervals": charges.charge_intervals,
    "payment_ltv": charges.payment_ltv,
    "charge_cohort_retention": charges.charge_cohort_retention,
    "spend_across_cutover": charges.spend_across_cutover,
    "daily_balance_ledger": ledger.daily_balance_ledger,
}


def test_components_sum_to_the_charge(spark, root):
    from tideline.sources.readers import Sources
    comps = charges.components_from(Sources(spark, root))
    per = comps.groupBy("charge_id").agg(F.sum("amount_cents").alias("parts"), F.sum("refunded_cents").alias("r"))
    cls = charges.charge_classification(spark, root)
    bad = per.join(cls, "charge_id").where(F.col("subscription_price").isNotNull() &
                                           ((F.col("parts") != F.col("amount_cents")) |
                                            (F.col("r") != F.col("refunded_cents"))))
    assert bad.count() == 0


def test_ledger_example(spark):
    # Made-up entries: a charge on day 1 and a payout created on day 1, available on day 3.
    rows = [("t1", "charge", None, "eur", None, 1000, 1000, "2023-01-01 10:00:00", 1672567200),
            ("t2", "payout", None, "eur", None, -600, -600, "2023-01-01 11:00:00", 1672740000)]
    df = spark.createDataFrame(rows, "id string, type string, description string, currency string, source string, "
                                     "amount long, net long, created string, available_on long") \
        .withColumn("created", F.col("created").cast("timestamp"))
    got = {str(r.day): r.balance for r in ledger.daily_balance_of(df).collect()}
    assert got == {"2023-01-01": 1000, "2023-01-03": 400}


def test_ledger_rerun_replaces(spark, tmp_path):
    from tideline.sources.readers import read_source
    import os
    entries = ledger.dated_entries(read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
                                               "ledger_entries"))
    table = ledger.daily_balance_of(read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
                                                "ledger_entries"))
    from tideline.sources.sinks import read_table
    first = ledger.publish_ledger(table, entries, str(tmp_path))
    n = spark.read.parquet(first["ledger"]).count()
    second = ledger.publish_ledger(table, entries, str(tmp_path))
    assert second["ledger"] != first["ledger"]
    assert read_table(spark, str(tmp_path / "daily_balance")).count() == n
    assert spark.read.parquet(first["ledger"]).count() == n
