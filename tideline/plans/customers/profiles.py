"""Customer profile (one row per app user), segments and the help-desk view.

Every input is first aggregated to one row per user (or per payment customer,
then mapped to its user), so the profile is a chain of equi-joins on the user
id that Spark plans as co-partitioned shuffles; no input is joined at a finer
grain than the user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import days_between, lit_date, utc_date
from tideline.functions.text import capitalize_words, normalize_phone
from tideline.plans.customers.accounts import distinct_accounts, referral_edges
from tideline.plans.customers.subscriptions import newest_versions, primary_subscription_of
from tideline.plans.finance.charges import components_from
from tideline.plans.finance.invoices import customer_coupons_of, live_invoice_items_of
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.places.points import place_dimension_of, place_directory_of
from tideline.plans.retention.history import dated_allocation
from tideline.plans.supply.scores import basket_scores_of
from tideline.session import tables_dir
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_table


def order_totals(allocation: DataFrame, scores: DataFrame, sale_docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user: orders, gross revenue by type and year, dates, highest box
    ordinal, mean basket score and whether a half-price coupon was used."""
    year = as_of.year
    t = F.col("sale_type")
    rows = allocation.where(F.col("user_id").isNotNull()).join(
        scores.select("order_id", "sale_type", "total_score"), ["order_id", "sale_type"], "left")
    per = rows.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        (F.sum("amount_cents") / 100).alias("revenue"),
        *[(F.coalesce(F.sum(F.when(t == x, F.col("amount_cents"))), F.lit(0)) / 100).alias(f"revenue_{x}")
          for x in ("box", "shop", "addon")],
        (F.coalesce(F.sum(F.when(F.year("sale_date") == year, F.col("amount_cents"))), F.lit(0)) / 100)
        .alias("revenue_this_year"),
        (F.coalesce(F.sum(F.when(F.year("sale_date") == year - 1, F.col("amount_cents"))), F.lit(0)) / 100)
        .alias("revenue_last_year"),
        F.min("sale_date").alias("first_order"), F.max("sale_date").alias("last_order"),
        F.max(F.when(t == "box", F.col("sale_date"))).alias("last_box_order"),
        F.max(F.when(t == "shop", F.col("sale_date"))).alias("last_shop_order"),
        F.max(F.when(t == "box", F.col("box_nth"))).alias("max_box_nth"),
        F.avg("total_score").alias("mean_score"))
    half = sale_docs.where(F.col("payment.coupon.discountpercentage") == 50).select(
        F.col("user._id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("half_price", F.lit(True))
    return per.join(half, "user_id", "left")


def payment_totals(components: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user (through the payment customer id): payments and refunds in euros."""
    per_customer = components.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        (F.sum("amount_cents") / 100).alias("payments"), (F.sum("refunded_cents") / 100).alias("refunds"))
    return accounts.select(F.col("_id").alias("user_id"), "customer").where(F.col("customer").isNotNull()) \
        .join(per_customer, "customer").drop("customer")


def customer_360_of(src: Sources, as_of: dt.date, settings: Settings = DEFAULTS, items: DataFrame | None = None,
                    allocation: DataFrame | None = None, components: DataFrame | None = None) -> DataFrame:
    """One row per app user: identity, referrals, primary subscription,
    coupons, orders and revenue, recency, tenure, churn, scores and payments.

    Stored order items, allocations and charge components are used where given."""
    accounts = distinct_accounts(src.app_accounts)
    items = newest_items(src.sale_docs) if items is None else items
    allocation = dated_allocation(allocate(items) if allocation is None else allocation, settings)
    components = components_from(src) if components is None else components
    scores = basket_scores_of(items, src.quality_scores)
    referrals = referral_edges(src.app_accounts).groupBy(F.col("src").alias("user_id")) \
        .agg(F.countDistinct("dst").alias("referrals"))
    primary = primary_subscription_of(src.subscription_log, as_of, settings)
    coupons = customer_coupons_of(live_invoice_items_of(src.invoice_lines), settings)
    orders = order_totals(allocation, scores, src.sale_docs, as_of)
    payments = payment_totals(components, accounts)
    subs = newest_versions(src.subscription_log).select(
        F.col("_id").alias("primary_id"), F.col("place._id").alias("place_id"),
        F.col("allergies.oysters").alias("allergy_oysters"),
        F.col("allergies.crustaceans").alias("allergy_crustaceans"),
        F.col("allergies.shells").alias("allergy_shells"), F.col("allergies.fishes").alias("allergy_fishes"))
    today = lit_date(as_of)
    base = accounts.select(
        F.col("_id").alias("user_id"), "customer", "email", "role", "newsletter",
        capitalize_words(F.col("firstname")).alias("firstname"), F.upper(F.col("lastname")).alias("lastname"),
        normalize_phone(F.col("phone"), settings.phone_prefix).alias("phone"),
        utc_date(F.col("createdat")).alias("created_date"))
    out = base.join(referrals, "user_id", "left").join(primary, "user_id", "left") \
        .join(subs, "primary_id", "left").join(orders, "user_id", "left").join(payments, "user_id", "left")
    out = out.join(coupons.select("customer", "first_source", "last_code",
                                  (F.col("coupon_cents") / 100).alias("coupons")), "customer", "left")
    recency = days_between(F.col("last_order"), today)
    return out.select(
        "user_id", "customer", "email", "role", "newsletter", "firstname", "lastname", "phone", "created_date",
        F.coalesce("referrals", F.lit(0)).alias("referrals"), "primary_id", "primary_active",
        F.coalesce("active_count", F.lit(0)).alias("active_count"), "first_start", "next_preparation",
        "next_delivery", "place_id", "allergy_oysters", "allergy_crustaceans", "allergy_shells", "allergy_fishes",
        F.coalesce("orders", F.lit(0)).alias("orders"), "revenue", "revenue_box", "revenue_shop", "revenue_addon",
        "revenue_this_year", "revenue_last_year", F.try_divide(F.col("revenue"), F.col("orders")).alias("aov"),
        "first_order", "last_order", "last_box_order", "last_shop_order", "max_box_nth", "mean_score",
        recency.alias("recency"), days_between(F.col("first_order"), today).alias("tenure"),
        (recency > settings.churn_days).alias("churned"), "payments", "refunds",
        (F.coalesce("payments", F.lit(0)) - F.coalesce("refunds", F.lit(0))).alias("net_payments"),
        F.coalesce("half_price", F.lit(False)).alias("half_price"), F.col("first_source").alias("coupon_source"),
        F.col("last_code").alias("coupon_code"), "coupons")


def customer_360(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """One row per app user: identity, referrals, primary subscription, coupons, orders and revenue, recency,
    tenure, churn, scores and payments."""
    return customer_360_of(Sources(spark, root), as_of)


# Lifecycle phase of a customer, tested in this order on lifetime totals.
SEGMENT_PHASES = ("first_purchase", "shop_customer", "subscriber", "promoter", "mega", "former", "other")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def segment_phase(settings: Settings = DEFAULTS) -> F.Column:
    active = F.coalesce(F.col("primary_active"), F.lit(False))
    former = F.col("primary_id").isNotNull() & ~active
    recency = F.col("recency")
    box = F.coalesce(F.col("revenue_box"), F.lit(0))
    shop = F.coalesce(F.col("revenue_shop"), F.lit(0))
    repeat = F.col("orders") > 1
    rules = {
        "first_purchase": (F.col("orders") == 1)
        & (F.coalesce(F.col("max_box_nth"), F.lit(0)).isin(0) | ((F.col("max_box_nth") == 1) & active))
        & (recency < settings.churn_days),
        "shop_customer": repeat & (shop > 0) & ((box == 0) | former) & (recency < settings.churn_days),
        "subscriber": repeat & (box > 0) & active,
        "promoter": (repeat & (F.col("revenue") > settings.promoter_revenue) & active
                     & (F.col("max_box_nth") > settings.promoter_box_nth))
        | (F.col("referrals") > settings.promoter_referrals) | (F.col("aov") > settings.promoter_aov),
        "mega": repeat & (F.col("revenue") > settings.mega_revenue)
        & (F.coalesce(F.col("refunds"), F.lit(0)) < settings.mega_max_refunds) & active,
        "former": (former & (F.col("last_shop_order") < F.col("last_box_order")))
        | ((box == 0) & (shop > 0) & (recency > settings.churn_days)),
    }
    expr = None
    for name in SEGMENT_PHASES[:-1]:
        cond = F.coalesce(rules[name], F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def crm_stage(settings: Settings = DEFAULTS) -> F.Column:
    active = F.coalesce(F.col("primary_active"), F.lit(False))
    former = F.col("primary_id").isNotNull() & ~active
    paying = F.coalesce(F.col("payments"), F.lit(0)) > 0
    recent = F.coalesce(F.col("recency") <= settings.churn_days, F.lit(False))
    return (F.when(active, F.lit("subscriber"))
            .when((former | paying) & recent, F.lit("customer"))
            .when(former | paying, F.lit("former_customer"))
            .otherwise(F.lit("lead")))


def customer_segments_of(profiles: DataFrame, places: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Phase, CRM stage, preparation day and date, choice date and home or
    pickup delivery per user.  ``places`` holds place_id, service_day, region
    and delivery_type."""
    joined = profiles.join(places, "place_id", "left")
    capital = F.col("region") == settings.capital_region
    day_index = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("service_day"))
    day_before = F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), ((day_index + 5) % 7).cast("int"))
    prep_day = (F.when(capital & F.col("service_day").isin("Tuesday", "Wednesday", "Thursday", "Friday"),
                       F.col("service_day"))
                .when(~capital & (day_index > 0), day_before))
    return joined.select(
        "user_id", segment_phase(settings).alias("phase"), crm_stage(settings).alias("crm_stage"),
        prep_day.alias("preparation_day"), F.col("next_preparation").alias("preparation_date"),
        F.date_sub(F.col("next_preparation"), 1).alias("choice_date"),
        F.when(F.col("delivery_type") == "home", F.lit("home"))
        .when(F.col("place_id").isNotNull(), F.lit("pickup")).alias("delivery_mode"))


def place_facts(src: Sources, as_of: dt.date) -> DataFrame:
    """Per pickup point: service day, region and delivery type."""
    directory = place_directory_of(src.pickup_points).select("place_id", "service_day")
    dimension = place_dimension_of(src.pickup_points, src.postcode_areas, as_of).select(
        "place_id", "region", "delivery_type")
    return directory.join(dimension, "place_id", "left")


def customer_segments(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Phase, CRM stage, preparation day and date, choice date and home or pickup delivery per user. ``places``
    holds place_id, service_day, region and delivery_type."""
    src = Sources(spark, root)
    return customer_segments_of(customer_360_of(src, as_of), place_facts(src, as_of))


# French calendar names used in support-desk labels.
FRENCH_DAYS = ("dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi")
FRENCH_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre",
                 "novembre", "décembre")


def french_date(d: F.Column) -> F.Column:
    """'mardi 2 janvier 2024' for 2024-01-02; NULL for NULL."""
    day = F.get(F.array(*[F.lit(x) for x in FRENCH_DAYS]), F.dayofweek(d) - 1)
    month = F.get(F.array(*[F.lit(x) for x in FRENCH_MONTHS]), F.month(d) - 1)
    return F.concat(day, F.lit(" "), F.dayofmonth(d).cast("string"), F.lit(" "), month, F.lit(" "),
                    F.year(d).cast("string"))


def helpdesk_profiles_of(profiles: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Support-desk view: zero defaults, boolean flags, short staff names and
    French date labels."""
    joined = profiles.join(segments, "user_id", "left")
    staff = F.col("email").endswith("@" + settings.staff_domain)
    return joined.select(
        "user_id", "email",
        F.when(staff, F.substring_index(F.col("email"), "@", 1)).alias("staff_name"),
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("display_name"), "phone",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "revenue", "revenue_box", "revenue_shop",
                                                      "revenue_addon", "payments", "refunds", "referrals")],
        F.coalesce(F.col("primary_active"), F.lit(False)).alias("has_subscription"),
        (F.coalesce("allergy_oysters", F.lit(False)) | F.coalesce("allergy_crustaceans", F.lit(False))
         | F.coalesce("allergy_shells", F.lit(False)) | F.coalesce("allergy_fishes", F.lit(False)))
        .alias("has_allergy"),
        F.coalesce(F.col("newsletter"), F.lit(False)).alias("newsletter"),
        "phase", "crm_stage",
        french_date(F.col("created_date")).alias("created_label"),
        french_date(F.col("last_order")).alias("last_order_label"),
        french_date(F.col("next_delivery")).alias("next_delivery_label"))


def helpdesk_profiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Support-desk view: zero defaults, boolean flags, short staff names and French date labels."""
    src = Sources(spark, root)
    profiles = customer_360_of(src, as_of)
    return helpdesk_profiles_of(profiles, customer_segments_of(profiles, place_facts(src, as_of)))


def refresh_customer_profiles(spark: SparkSession, src: Sources, as_of: dt.date, target: str) -> dict[str, str]:
    """Build the profile once, store it, then derive and store the segments and
    the help-desk view from the stored copy (the profile plan is not rerun)."""
    paths = {"profiles": write_table(customer_360_of(src, as_of), f"{target}/customer_360")}
    stored = spark.read.parquet(paths["profiles"])
    paths["segments"] = write_table(customer_segments_of(stored, place_facts(src, as_of)),
                                    f"{target}/customer_segments")
    paths["helpdesk"] = write_table(helpdesk_profiles_of(stored, spark.read.parquet(paths["segments"])),
                                    f"{target}/helpdesk_profiles")
    return paths


def customer_profile_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """The whole customer job; returns the stored profile."""
    paths = refresh_customer_profiles(spark, Sources(spark, root), as_of, tables_dir(spark, root))
    return spark.read.parquet(paths["profiles"])
