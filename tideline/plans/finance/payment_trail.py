"""Each payment followed from the order to the charge and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources


def paid_orders_of(sale_docs: DataFrame) -> DataFrame:
    """Newest version of each order that names a charge or was paid, with its amounts in cents."""
    versions = sale_docs.select(
        F.col("_id").alias("order_id"), "updatedat", F.col("payment.stripe.chargeid").alias("charge_id"),
        F.col("payment.status").alias("status"), F.col("payment.price.ttc").alias("order_cents"),
        F.col("payment.refundedprice.ttc").alias("order_refund_cents"))
    # Of versions written at one moment the most complete wins, on every run the same.
    newest = pick_one(versions, ["order_id"], [(name, "max") for name in (
        "updatedat", "status", "charge_id", "order_cents", "order_refund_cents")])
    return newest.where("charge_id is not null or status in ('paid', 'refunded')").drop("updatedat", "status")


def booked_payments_of(charges: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """One row per charge id known to the provider's charges or to the ledger, with what each says."""
    charged = pick_one(charges.where("status = 'succeeded'").select(
        F.col("id").alias("charge_id"), "_sdc_extracted_at", F.col("amount").alias("charge_cents"),
        F.col("amount_refunded").alias("charge_refund_cents")), ["charge_id"], [("_sdc_extracted_at", "max")])
    booked = ledger_entries.where("type in ('charge', 'payment') and source is not null").select(
        "id", F.col("source").alias("charge_id"), "amount").distinct()
    booked = booked.groupBy("charge_id").agg(F.sum("amount").alias("ledger_cents"))
    return charged.drop("_sdc_extracted_at").join(booked, "charge_id", "full")


def payment_trail_of(sale_docs: DataFrame, charges: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """One row per paid order beside its charge and ledger entries, and one per payment without an order.

    ``finding`` names the first thing that is missing or differs."""
    orders = paid_orders_of(sale_docs)
    # Orders that name no charge match nothing; in the join they would all meet in one task.
    trail = orders.where("charge_id is not null").join(booked_payments_of(charges, ledger_entries), "charge_id", "full")
    trail = trail.unionByName(orders.where("charge_id is null"), allowMissingColumns=True)
    trail = trail.fillna(0, ["order_refund_cents", "charge_refund_cents"])
    agree = F.col("order_cents").eqNullSafe(F.col("charge_cents")) & (F.col("charge_cents") == F.col("ledger_cents"))
    finding = (F.when(F.col("charge_cents").isNull(), "missing_charge")
               .when(F.col("order_id").isNull(), "missing_order")
               .when(F.col("ledger_cents").isNull(), "missing_in_ledger")
               .when(~agree, "amount_differs")
               .when(F.col("order_refund_cents") != F.col("charge_refund_cents"), "refund_differs")
               .otherwise("agrees"))
    return trail.select("order_id", "charge_id", "order_cents", "charge_cents", "ledger_cents", "order_refund_cents",
                        "charge_refund_cents", finding.alias("finding"))


def payment_trail(spark: SparkSession, root: str) -> DataFrame:
    """What is missing or differs between orders, charges and the ledger, before the books close."""
    src = Sources(spark, root)
    return payment_trail_of(src.sale_docs, src.charges, src.ledger_entries)
