"""Cohorts, monthly retention and lifetime value, acquisition and the
returning-customer snapshot, all from allocated order revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import days_between, lit_date, month_start, months_between_calendar, utc_date
from tideline.functions.numbers import round_half_up
from tideline.plans.customers.accounts import distinct_accounts
from tideline.plans.finance.charges import cohort_retention, lifetime
from tideline.plans.finance.invoices import customer_coupons_of, live_invoice_items_of
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.retention.history import dated_allocation
from tideline.plans.orders.reports import sale_date
from tideline.session import tables_dir
from tideline.settings import DEFAULTS, Settings
from tideline.sources.sinks import append_incremental, stored_max
from tideline.sources.readers import Sources


def _allocation(src: Sources) -> DataFrame:
    return dated_allocation(allocate(newest_items(src.sale_docs)))


def order_cohort_retention_of(sales: DataFrame) -> DataFrame:
    return cohort_retention(sales.where(F.col("sale_type").isin("box", "addon")), "user_id", "sale_date")


def order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Box and add-on customers per first-purchase month and months since."""
    return order_cohort_retention_of(_allocation(Sources(spark, root)))


def cohort_sales_of(allocation: DataFrame, app_accounts: DataFrame, coupons: DataFrame) -> DataFrame:
    """Each sale with its gaps from the user's first sale and first box, the
    sign-up date and the coupon source of the paying customer."""
    rows = allocation.where(F.col("user_id").isNotNull())
    firsts = rows.groupBy("user_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.min(F.when(F.col("sale_type").isin("box", "addon"), F.col("sale_date"))).alias("first_box"))
    rows = rows.join(firsts, "user_id")
    signups = distinct_accounts(app_accounts).select(F.col("_id").alias("user_id"),
                                                     utc_date(F.col("createdat")).alias("signup_date"))
    rows = rows.join(signups, "user_id", "left")
    rows = rows.join(coupons.select("customer", F.col("first_source").alias("coupon_source")), "customer", "left")
    return rows.select(
        "order_id", "sale_type", "user_id", "sale_date", "signup_date", "first_sale", "first_box",
        days_between(F.col("first_sale"), F.col("sale_date")).alias("days_since_first"),
        months_between_calendar(F.col("first_sale"), F.col("sale_date")).alias("months_since_first"),
        months_between_calendar(F.col("first_box"), F.col("sale_date")).alias("months_since_box"),
        "coupon_source")


def cohort_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with its gaps from the user's first sale and first box, the sign-up date and the coupon source
    of the paying customer."""
    src = Sources(spark, root)
    coupons = customer_coupons_of(live_invoice_items_of(src.invoice_lines))
    return cohort_sales_of(_allocation(src), src.app_accounts, coupons)


def monthly_retention_ltv_of(allocation: DataFrame) -> DataFrame:
    """Per month: active, new and returning paying customers, orders,
    frequency, revenue, retention (against the previous month present),
    lifetime and customer value."""
    rows = allocation.where(F.col("customer").isNotNull()).withColumn("month", month_start(F.col("sale_date")))
    months = rows.select("customer", "month").distinct()
    w = Window.partitionBy("customer").orderBy("month")
    months = months.withColumn("gap", months_between_calendar(F.lag("month").over(w), F.col("month")))
    per_customer = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("gap").isNull(), F.lit(1))).alias("new"),
        *[F.count(F.when(F.col("gap") == k, F.lit(1))).alias(f"back_{k}") for k in (1, 2, 3)])
    money = rows.groupBy("month").agg(F.countDistinct("order_id").alias("orders"),
                                      (F.sum("amount_cents") / 100).alias("revenue"))
    per = per_customer.join(money, "month")
    # Monthly totals hold one row per month, so one ordered window over them is small.
    by_month = Window.orderBy("month")
    per = per.withColumn("frequency", F.col("orders") / F.col("active")) \
        .withColumn("rpc", round_half_up(F.col("revenue") / F.col("active"), 2)) \
        .withColumn("retention", round_half_up(F.col("back_1") / F.lag("active").over(by_month), 2))
    per = per.withColumn("lifetime", lifetime(F.col("retention")))
    return per.select("month", "active", "new", "back_1", "back_2", "back_3", "orders", "frequency", "revenue",
                      "rpc", "retention", "lifetime", (F.col("rpc") * F.col("lifetime")).alias("value"))


def monthly_retention_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active, new and returning paying customers, orders, frequency, revenue, retention (against
    the previous month present), lifetime and customer value."""
    return monthly_retention_ltv_of(_allocation(Sources(spark, root)))


CADENCES = ("weekly", "biweekly", "fourweekly")


def daily_acquisition_of(allocation: DataFrame) -> DataFrame:
    """Per first-box day: new subscribers in total and by cadence, and new shop buyers."""
    rows = allocation.where(F.col("user_id").isNotNull())
    boxes = rows.where(F.col("sale_type") == "box")
    first_box = boxes.groupBy("user_id").agg(F.min("sale_date").alias("sale_date"))
    first_rows = boxes.join(first_box, ["user_id", "sale_date"]).select("user_id", F.col("sale_date").alias("day"),
                                                                        "rate")
    subs = first_rows.groupBy("day").agg(
        F.countDistinct("user_id").alias("new_subscribers"),
        *[F.countDistinct(F.when(F.col("rate") == c, F.col("user_id"))).alias(f"new_{c}") for c in CADENCES])
    first_shop = rows.where(F.col("sale_type") == "shop").groupBy("user_id").agg(F.min("sale_date").alias("day"))
    shops = first_shop.groupBy("day").agg(F.count(F.lit(1)).alias("new_shop"))
    out = subs.join(shops, "day", "left")
    return out.select("day", "new_subscribers", *[f"new_{c}" for c in CADENCES],
                      F.coalesce("new_shop", F.lit(0)).alias("new_shop"))


def daily_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Per first-box day: new subscribers in total and by cadence, and new shop buyers."""
    return daily_acquisition_of(_allocation(Sources(spark, root)))


def daily_subscriber_mix_of(items: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per sale date, distinct new and returning users among orders carrying an
    app subscription; a user is new on their first such date."""
    rows = items.where(F.col("subscription_id").isNotNull() & F.col("user_id").isNotNull()) \
        .select("user_id", sale_date(utc_date(F.col("shipping_at")), settings).alias("sale_date")).distinct()
    first = rows.groupBy("user_id").agg(F.min("sale_date").alias("first"))
    rows = rows.join(first, "user_id")
    return rows.groupBy("sale_date").agg(
        F.countDistinct(F.when(F.col("sale_date") == F.col("first"), F.col("user_id"))).alias("new_users"),
        F.countDistinct(F.when(F.col("sale_date") > F.col("first"), F.col("user_id"))).alias("returning_users"))


def daily_subscriber_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, distinct new and returning users among orders carrying an app subscription; a user is new
    on their first such date."""
    return daily_subscriber_mix_of(newest_items(Sources(spark, root).sale_docs))


# --- returning-customer snapshot -----------------------------------------------

def returning_snapshot_row(allocation: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for run date ``as_of``: last calendar month's box customers and
    how many of them have a box this month up to ``as_of``."""
    today = lit_date(as_of)
    this_month = F.trunc(today, "month")
    last_month = F.add_months(this_month, -1)
    boxes = allocation.where((F.col("sale_type") == "box") & F.col("user_id").isNotNull())
    per_user = boxes.groupBy("user_id").agg(
        F.max(((F.col("sale_date") >= last_month) & (F.col("sale_date") < this_month)).cast("int")).alias("last"),
        F.max(((F.col("sale_date") >= this_month) & (F.col("sale_date") <= today)).cast("int")).alias("now"))
    return per_user.agg(
        F.count(F.when(F.col("last") == 1, F.lit(1))).alias("last_month_customers"),
        F.count(F.when((F.col("last") == 1) & (F.col("now") == 1), F.lit(1))).alias("returning_customers")) \
        .select(today.alias("run_date"), "last_month_customers", "returning_customers")


def append_returning_snapshot(spark: SparkSession, allocation: DataFrame, as_of: dt.date, path: str) -> DataFrame:
    """Add the run's row to the snapshot table at ``path`` unless a run on or
    after ``as_of`` is already stored; returns the stored history.

    The row is appended through ``append_incremental`` on the run date, so a
    repeated run adds nothing and nothing stored is ever rewritten."""
    latest = stored_max(spark, path, "run_date")
    if latest is None or as_of > latest:
        append_incremental(returning_snapshot_row(allocation, as_of), path, "run_date", partition_by="run_date")
    return spark.read.parquet(path).select("run_date", "last_month_customers", "returning_customers")


def returning_snapshot_append(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of,
                              path: str | None = None) -> DataFrame:
    """Append this run's row (last month's box customers and how many are back this month) to the snapshot
    history and return it."""
    target = path or f"{tables_dir(spark, root)}/returning_snapshot"
    return append_returning_snapshot(spark, _allocation(Sources(spark, root)), as_of, target)
