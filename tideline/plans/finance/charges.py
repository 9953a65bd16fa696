"""Charges of the payment provider: classification, components and reports.

A charge is classified from its description and its invoice's line, then split
into components: a box-with-add-on charge becomes a box row (the subscription
price) and an add-on row (the rest), every other charge stays one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import days_between, lit_date, month_start, months_between_calendar, utc_date
from tideline.functions.numbers import round_half_up
from tideline.functions.text import comma_part
from tideline.operators.joins import lookup
from tideline.operators.versions import keep_latest, pick_one
from tideline.plans.customers.accounts import distinct_accounts
from tideline.plans.finance.invoices import coupon_items, live_invoice_items_of
from tideline.plans.orders.items import newest_items
from tideline.plans.places.lookups import place_postcode, postcode_areas_by_code
from tideline.session import tables_dir
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_table

# Component labels counted as box revenue.
BOX_COMPONENTS = ("box", "box_coupon", "box_referral")


def newest_succeeded_charges(charges: DataFrame) -> DataFrame:
    """The latest extraction of each succeeded charge."""
    ok = charges.where(F.col("status") == "succeeded")
    return pick_one(ok, ["id"], [("_sdc_extracted_at", "max")])


def newest_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """One line per invoice: the latest extraction, ties to the smallest id."""
    latest = keep_latest(invoice_lines.where(F.col("invoice").isNotNull()), ["invoice"], "_sdc_extracted_at",
                         null_safe=False)
    return pick_one(latest, ["invoice"], [("id", "min")])


def subscriptions_by_provider_id(subscription_log: DataFrame) -> DataFrame:
    """App subscriptions keyed by the provider's subscription id: each
    subscription's latest update (ties to the greatest sequence), then the
    greatest app id per provider id."""
    newest = pick_one(subscription_log, ["_id"], [("updatedat", "max"), ("_sdc_sequence", "max")])
    rows = newest.where(F.col("stripe_id").isNotNull()).select(
        "stripe_id", "_id", F.col("price").alias("subscription_price"), F.col("place._id").alias("place_id"),
        F.col("place.description").alias("place_description"))
    return pick_one(rows, ["stripe_id"], [("_id", "max")])


def charge_type(description, line_type):
    """First matching rule; a NULL description matches no text rule."""
    lower = F.lower(description)
    return (F.when(description.contains("tit plus"), F.lit("box_addon"))
            .when(lower.contains("coupon"), F.lit("box_coupon"))
            .when(lower.contains("parrainage"), F.lit("box_referral"))
            .when((line_type == "subscription") | lower.contains("casier"), F.lit("box"))
            .when(line_type.isNull(), F.lit("shop"))
            .otherwise(F.lit("other")))


def classify_charges(charges: DataFrame, invoice_lines: DataFrame, subscription_log: DataFrame) -> DataFrame:
    """One row per succeeded charge with its type, subscription price and
    add-on and shop amounts.  Grain: charge_id."""
    ch = newest_succeeded_charges(charges).select(
        F.col("id").alias("charge_id"), "created", "customer", "receipt_email", "description", "amount",
        "amount_refunded", "invoice")
    lines = newest_invoice_lines(invoice_lines).select("invoice", F.col("type").alias("line_type"),
                                                       F.col("subscription").alias("stripe_id"))
    subs = subscriptions_by_provider_id(subscription_log)
    joined = ch.join(lines, "invoice", "left")
    joined = joined.join(subs, "stripe_id", "left")
    kind = charge_type(F.col("description"), F.col("line_type"))
    return joined.select(
        "charge_id", "created", utc_date(F.col("created")).alias("charge_date"), "customer", "receipt_email",
        kind.alias("charge_type"), F.col("amount").alias("amount_cents"),
        F.col("amount_refunded").alias("refunded_cents"), "subscription_price",
        F.when(kind == "box_addon", F.col("amount") - F.col("subscription_price")).otherwise(F.lit(0))
        .cast("bigint").alias("addon_cents"),
        F.when(kind == "shop", F.col("amount")).otherwise(F.lit(0)).cast("bigint").alias("shop_cents"),
        F.col("_id").alias("subscription_id"), "place_id", "place_description")


CLASSIFICATION_COLUMNS = ["charge_id", "charge_date", "customer", "receipt_email", "charge_type", "amount_cents",
                          "refunded_cents", "subscription_price", "addon_cents", "shop_cents", "subscription_id",
                          "place_id"]


def charge_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each succeeded charge classified as box, box with add-on, coupon, referral, shop or other, with
    subscription price and add-on and shop amounts."""
    src = Sources(spark, root)
    return classify_charges(src.charges, src.invoice_lines, src.subscription_log).select(*CLASSIFICATION_COLUMNS)


def split_components(classified: DataFrame, postcode_areas: DataFrame) -> DataFrame:
    """One row per charge component with region and city of the subscription's
    place.  Refunds sit on the first component only, so they sum once.
    Grain: (charge_id, component)."""
    split = F.col("charge_type") == "box_addon"
    parts = F.when(split, F.array(
        F.struct(F.lit("box").alias("component"), F.col("subscription_price").alias("amount"),
                 F.lit(True).alias("first")),
        F.struct(F.lit("addon").alias("component"), F.col("addon_cents").alias("amount"),
                 F.lit(False).alias("first")))).otherwise(F.array(
        F.struct(F.col("charge_type").alias("component"), F.col("amount_cents").alias("amount"),
                 F.lit(True).alias("first"))))
    rows = classified.select("*", F.inline(parts))
    areas = postcode_areas_by_code(postcode_areas).select(
        "code_postal", F.coalesce("region", "commune").alias("region"))
    rows = rows.withColumn("code_postal", place_postcode(F.col("place_description")))
    rows = lookup(rows, areas, "code_postal")
    return rows.select(
        "charge_id", "component", "charge_date", "created", "customer", "receipt_email",
        F.col("amount").cast("bigint").alias("amount_cents"),
        F.when(F.col("first"), F.col("refunded_cents")).otherwise(F.lit(0)).cast("bigint").alias("refunded_cents"),
        F.col("code_postal").alias("postcode"), "region", comma_part(F.col("place_description"), 1).alias("city"),
        "subscription_id", "place_id", "charge_type")


COMPONENT_COLUMNS = ["charge_id", "component", "charge_date", "customer", "receipt_email", "amount_cents",
                     "refunded_cents", "postcode", "region", "city"]


def components_from(src: Sources) -> DataFrame:
    return split_components(classify_charges(src.charges, src.invoice_lines, src.subscription_log),
                            src.postcode_areas)


def publish_components(components: DataFrame, target: str) -> dict[str, str]:
    """Store new versions of the component table and of the global sales
    report (positive amounts only) under ``target``; returns their paths."""
    table = components.select(*COMPONENT_COLUMNS)
    return {"components": write_table(table, f"{target}/charge_components"),
            "global_sales": write_table(table.where(F.col("amount_cents") > 0), f"{target}/global_sales")}


def charge_components(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and return the charge component table."""
    paths = publish_components(components_from(Sources(spark, root)), tables_dir(spark, root))
    return spark.read.parquet(paths["components"])


# --- reports over components --------------------------------------------------

def _sum_where(cond, col="amount_cents"):
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")


DEFAULT_PERIOD = (dt.date(2022, 1, 1), dt.date(2024, 12, 31))


def period_payments_of(components: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Payments by type and refunds per customer, subscription and e-mail
    within an inclusive date range; absent types are 0."""
    rows = components.where(F.col("charge_date").between(lit_date(start), lit_date(end)))
    comp = F.col("component")
    return rows.groupBy("customer", "subscription_id", "receipt_email").agg(
        _sum_where(F.lit(True)).alias("total"), _sum_where(comp == "shop").alias("shop"),
        _sum_where(comp.isin(*BOX_COMPONENTS)).alias("box"), _sum_where(comp == "addon").alias("addon"),
        _sum_where(F.lit(True), "refunded_cents").alias("refunds"))


def period_payments(spark: SparkSession, root: str, start: dt.date = DEFAULT_PERIOD[0],
                    end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Payments by type and refunds per customer, subscription and e-mail within an inclusive date range;
    absent types are 0."""
    return period_payments_of(components_from(Sources(spark, root)), start, end)


def place_payments_of(components: DataFrame, pickup_points: DataFrame) -> DataFrame:
    """Amount charged (euros) and distinct paying customers per pickup point."""
    per_place = components.groupBy("place_id").agg(
        (F.sum("amount_cents") / 100).alias("amount"), F.countDistinct("customer").alias("customers"))
    places = pickup_points.select(F.col("_id").alias("place_id"), "name", F.col("description").alias("address"))
    out = lookup(per_place, places, "place_id")
    return out.select("place_id", "name", "address", "amount", "customers")


def place_payments(spark: SparkSession, root: str) -> DataFrame:
    """Amount charged (euros) and distinct paying customers per pickup point."""
    src = Sources(spark, root)
    return place_payments_of(components_from(src), src.pickup_points)


def new_vs_returning_of(components: DataFrame) -> DataFrame:
    """Per day, amounts and customers of a customer's first charge day ('new')
    and of later days ('returning')."""
    rows = components.where(F.col("customer").isNotNull())
    first = rows.groupBy("customer").agg(F.min("charge_date").alias("first_day"))
    rows = rows.join(first, "customer")
    kind = F.when(F.col("charge_date") == F.col("first_day"), F.lit("new")).otherwise(F.lit("returning"))
    return rows.groupBy("charge_date", kind.alias("kind")).agg(
        F.countDistinct("customer").alias("customers"), (F.sum("amount_cents") / 100).alias("amount"))


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Per day, amounts and customers of a customer's first charge day ('new') and of later days ('returning')."""
    return new_vs_returning_of(components_from(Sources(spark, root)))


def coupon_refund_daily_of(live_items: DataFrame, components: DataFrame) -> DataFrame:
    """Per day with coupons: absolute coupon total and that day's charge refunds."""
    coupons = coupon_items(live_items).groupBy("day").agg(F.abs(F.sum("amount")).alias("coupon_cents"))
    refunds = components.groupBy(F.col("charge_date").alias("day")).agg(F.sum("refunded_cents").alias("refunds"))
    out = coupons.join(refunds, "day", "left")
    return out.select("day", "coupon_cents", F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refund_cents"))


def coupon_refund_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day with coupons: absolute coupon total and that day's charge refunds."""
    src = Sources(spark, root)
    return coupon_refund_daily_of(live_invoice_items_of(src.invoice_lines), components_from(src))


def users_by_email(app_accounts: DataFrame) -> DataFrame:
    """The smallest app user id per exact e-mail text."""
    users = distinct_accounts(app_accounts).where(F.col("email").isNotNull())
    return users.groupBy(F.col("email").alias("receipt_email")).agg(F.min("_id").alias("user_id"))


def payment_customer_kpis_of(components: DataFrame, app_accounts: DataFrame, as_of: dt.date,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Spend by type, refunds, first and last payment, recency, tenure and churn
    per payment customer, e-mail and pickup point."""
    comp = F.col("component")
    per = components.groupBy("customer", "receipt_email", "place_id").agg(
        _sum_where(F.lit(True)).alias("total"), _sum_where(comp.isin(*BOX_COMPONENTS)).alias("box"),
        _sum_where(comp == "addon").alias("addon"), _sum_where(comp == "shop").alias("shop"),
        _sum_where(F.lit(True), "refunded_cents").alias("refunds"),
        F.min("charge_date").alias("first_payment"), F.max("charge_date").alias("last_payment"),
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.avg(F.when(comp == "shop", F.col("amount_cents"))).alias("mean_shop"))
    today = lit_date(as_of)
    per = per.withColumn("recency", days_between(F.col("last_payment"), today)) \
        .withColumn("tenure", days_between(F.col("first_payment"), today))
    out = per.join(users_by_email(app_accounts), "receipt_email", "left")
    return out.select("customer", "receipt_email", "place_id", "user_id", "total", "box", "addon", "shop", "refunds",
                      "first_payment", "last_payment", "recency", "tenure", "subscriptions", "mean_shop",
                      (F.col("recency") > settings.churn_days).alias("churned"))


def payment_customer_kpis(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Spend by type, refunds, first and last payment, recency, tenure and churn per payment customer, e-mail
    and pickup point."""
    src = Sources(spark, root)
    return payment_customer_kpis_of(components_from(src), src.app_accounts, as_of)


# --- intervals, cohorts and lifetime value ------------------------------------

def previous_charge_dates(rows: DataFrame) -> DataFrame:
    """The date of each charge's preceding charge of the same customer, in the
    order (created, charge_id).

    Computed on one row per (customer, day): a charge that is not the first of
    its day follows a charge of the same day; the first one follows the
    customer's previous charge day.  The window therefore runs over a
    customer's distinct days, never over all of a very active customer's
    charges, and the result is joined back on (customer, day)."""
    order = F.struct("created", "charge_id")
    days = rows.groupBy("customer", "charge_date").agg(F.min(order).alias("first"))
    w = Window.partitionBy("customer").orderBy("charge_date")
    days = days.withColumn("prev_day", F.lag("charge_date").over(w))
    joined = rows.join(days, ["customer", "charge_date"])
    return joined.withColumn("prev_date", F.when(order == F.col("first"), F.col("prev_day"))
                             .otherwise(F.col("charge_date"))).drop("first", "prev_day")


def charge_intervals_of(classified: DataFrame, app_accounts: DataFrame) -> DataFrame:
    """Each charge with the customer's previous charge date and the gap."""
    rows = previous_charge_dates(classified.where(F.col("customer").isNotNull()))
    out = rows.join(users_by_email(app_accounts), "receipt_email", "left")
    return out.select("charge_id", "customer", "charge_date", "amount_cents", "prev_date",
                      days_between(F.col("prev_date"), F.col("charge_date")).alias("gap_days"),
                      months_between_calendar(F.col("prev_date"), F.col("charge_date")).alias("gap_months"),
                      F.col("prev_date").isNull().alias("is_first"), "user_id")


def charge_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each charge with the customer's previous charge date and the gap."""
    src = Sources(spark, root)
    return charge_intervals_of(classify_charges(src.charges, src.invoice_lines, src.subscription_log),
                               src.app_accounts)


def lifetime(retention):
    """Expected lifetime in months from a monthly retention rate."""
    return round_half_up(F.try_divide(F.lit(1.0), 1 - retention), 2)


def payment_ltv_of(intervals: DataFrame) -> DataFrame:
    """Per month: paying customers, customers charged again within a month,
    revenue per customer, same-month retention, lifetime and value."""
    rows = intervals.withColumn("month", month_start(F.col("charge_date")))
    per = rows.groupBy("month").agg(
        F.countDistinct("customer").alias("customers"),
        F.countDistinct(F.when(F.col("gap_months") <= 1, F.col("customer"))).alias("retained"),
        (F.sum("amount_cents") / 100).alias("revenue"))
    per = per.withColumn("rpc", round_half_up(F.col("revenue") / F.col("customers"), 2)) \
        .withColumn("retention", round_half_up(F.col("retained") / F.col("customers"), 2))
    per = per.withColumn("lifetime", lifetime(F.col("retention")))
    return per.select("month", "customers", "retained", "revenue", "rpc", "retention", "lifetime",
                      (F.col("rpc") * F.col("lifetime")).alias("value"))


def payment_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Per month: paying customers, customers charged again within a month, revenue per customer, same-month
    retention, lifetime and value."""
    src = Sources(spark, root)
    return payment_ltv_of(charge_intervals_of(classify_charges(src.charges, src.invoice_lines,
                                                               src.subscription_log), src.app_accounts))


def cohort_retention(df: DataFrame, entity: str, date: str) -> DataFrame:
    """Distinct entities per first-activity month (yyyyMM) and calendar months
    since, with the cohort's month-0 size and the ratio."""
    rows = df.where(F.col(entity).isNotNull() & F.col(date).isNotNull()).select(entity, date)
    first = rows.groupBy(entity).agg(F.min(date).alias("first"))
    rows = rows.join(first, entity)
    rows = rows.select(entity, F.date_format("first", "yyyyMM").alias("cohort"),
                       months_between_calendar(F.col("first"), F.col(date)).alias("month_index"))
    per = rows.groupBy("cohort", "month_index").agg(F.countDistinct(entity).alias("customers"))
    size = per.where(F.col("month_index") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    out = per.join(size, "cohort", "left")
    return out.select("cohort", "month_index", "customers", "cohort_size",
                      (F.col("customers") / F.col("cohort_size")).alias("ratio"))


def charge_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paying customers per first-charge month and calendar months since, with cohort size and ratio."""
    src = Sources(spark, root)
    return cohort_retention(classify_charges(src.charges, src.invoice_lines, src.subscription_log),
                            "customer", "charge_date")


def spend_across_cutover_of(charges: DataFrame, items: DataFrame, cutover: dt.datetime) -> DataFrame:
    """Spend per e-mail text: provider charges (latest extraction, any status)
    created up to the cutover, plus item costs of orders created after it."""
    cut = F.lit(cutover.isoformat(sep=" ")).cast("timestamp")
    latest = pick_one(charges, ["id"], [("_sdc_extracted_at", "max")])
    before = latest.where(F.col("created") <= cut).select(
        F.col("receipt_email").alias("email"), F.col("amount").alias("charge_cents"),
        F.lit(None).cast("bigint").alias("item_cents"))
    after = items.where(F.col("createdat") > cut).select(
        F.col("user_email").alias("email"), F.lit(None).cast("bigint").alias("charge_cents"),
        F.col("item_cost").alias("item_cents"))
    both = before.unionByName(after)
    out = both.groupBy("email").agg(F.coalesce(F.sum("charge_cents"), F.lit(0)).alias("charge_cents"),
                                    F.coalesce(F.sum("item_cents"), F.lit(0)).alias("item_cents"))
    return out.withColumn("spend_cents", F.col("charge_cents") + F.col("item_cents"))


def spend_across_cutover(spark: SparkSession, root: str, cutover: dt.datetime = DEFAULTS.cutover) -> DataFrame:
    """Spend per e-mail text: provider charges (latest extraction, any status) created up to the cutover, plus
    item costs of orders created after it."""
    src = Sources(spark, root)
    return spend_across_cutover_of(src.charges, newest_items(src.sale_docs), cutover)
