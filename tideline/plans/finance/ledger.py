"""Balance ledger: daily buckets of net amounts and a running balance.

Payouts are dated by the day their funds become available, every other entry by
its creation day.  The balance of a day is the running sum, per currency, of
every entry dated up to and including it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import epoch_seconds_date, utc_date
from tideline.session import tables_dir
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_table

PAYMENT_TYPES = ("charge", "payment")
REFUND_TYPES = ("refund", "payment_refund", "payment_failure_refund")
KNOWN_TYPES = ("payout", "transfer", "adjustment") + PAYMENT_TYPES + REFUND_TYPES

BUCKETS = ("payouts", "net_transactions", "payments", "refunds", "transfers", "chargeback_withdrawals",
           "chargeback_reversals", "other_adjustments", "other_transactions")


def dated_entries(ledger_entries: DataFrame) -> DataFrame:
    """Entries with their ledger day."""
    day = F.when(F.col("type") == "payout", epoch_seconds_date(F.col("available_on"))) \
        .otherwise(utc_date(F.col("created")))
    return ledger_entries.select("id", "type", "description", "currency", "source", "amount", "net", "created",
                                 "available_on", day.alias("day"))


def bucket_flags() -> dict[str, F.Column]:
    t = F.col("type")
    desc = F.lower(F.col("description"))
    withdrawal = (t == "adjustment") & desc.startswith("chargeback withdrawal")
    reversal = (t == "adjustment") & desc.startswith("chargeback reversal")
    return {
        "payouts": t == "payout",
        "net_transactions": t != "payout",
        "payments": t.isin(*PAYMENT_TYPES),
        "refunds": t.isin(*REFUND_TYPES),
        "transfers": t == "transfer",
        "chargeback_withdrawals": withdrawal,
        "chargeback_reversals": reversal,
        "other_adjustments": (t == "adjustment") & F.col("description").isNotNull() & ~withdrawal & ~reversal,
        "other_transactions": ~t.isin(*KNOWN_TYPES),
    }


def daily_buckets(entries: DataFrame) -> DataFrame:
    """Net amounts per (day, currency) in each bucket; 0 for an empty bucket."""
    flags = bucket_flags()
    return entries.groupBy("day", "currency").agg(
        *[F.coalesce(F.sum(F.when(flag, F.col("net"))), F.lit(0)).cast("bigint").alias(name)
          for name, flag in flags.items()])


def with_balance(daily: DataFrame) -> DataFrame:
    """Running balance per currency over the days (one row per day and currency)."""
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum(F.col("payouts") + F.col("net_transactions")).over(w).cast("bigint"))


def daily_balance_of(ledger_entries: DataFrame) -> DataFrame:
    return with_balance(daily_buckets(dated_entries(ledger_entries))).select("day", "currency", *BUCKETS, "balance")


def publish_ledger(ledger: DataFrame, entries: DataFrame, target: str, files_per_month: int = 2) -> dict[str, str]:
    """Store new versions of the ledger and of the dated entry listing under
    ``target`` (readers take the latest, so each run replaces the last);
    returns the paths of the versions written.

    The listing is spread over ``files_per_month`` writer tasks per month by a
    hash of the entry id, so a month is never written by a single task."""
    paths = {"ledger": write_table(ledger, f"{target}/daily_balance")}
    # The listing is partitioned by month (one folder per month, entries sorted
    # by day inside), which keeps files large while months still prune.
    listing = entries.withColumn("month", F.trunc(F.col("day"), "month"))
    salt = F.pmod(F.xxhash64("id"), F.lit(files_per_month))
    paths["entries"] = write_table(listing.repartition("month", salt).sortWithinPartitions("day", "id"),
                                   f"{target}/balance_entries", partition_by="month")
    return paths


def daily_balance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Build, store (replacing) and return the daily ledger."""
    entries = dated_entries(Sources(spark, root).ledger_entries)
    paths = publish_ledger(with_balance(daily_buckets(entries)).select("day", "currency", *BUCKETS, "balance"),
                           entries, tables_dir(spark, root))
    return spark.read.parquet(paths["ledger"])
