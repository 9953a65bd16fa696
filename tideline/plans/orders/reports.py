"""Order-level reports built on the newest order items and the allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date, week_monday, week_number_sunday
from tideline.functions.text import text_before
from tideline.operators.joins import lookup
from tideline.operators.versions import keep_latest, pick_one
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.places.lookups import place_postcode, postcode_areas_by_code
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources


def sale_date(shipping_date, settings: Settings = DEFAULTS):
    """A sale is dated the day after its shipping date."""
    return F.date_add(shipping_date, settings.sale_date_offset_days)


def delivery_city(description):
    """City of an order address: the third comma part, else the second, trimmed."""
    parts = F.split(description, ",", -1)
    return (F.when(F.size(parts) >= 3, F.trim(F.get(parts, 2)))
            .when(F.size(parts) == 2, F.trim(F.get(parts, 1))))


# --- item and line listings -------------------------------------------------

def product_sales_of(items: DataFrame) -> DataFrame:
    """Distinct sold items of paid or status-less orders with delivery city."""
    paid = items.where(F.col("status").isNull() | (F.col("status") == "paid"))
    return paid.select(
        "order_id", "sale_type", utc_date(F.col("shipping_at")).alias("shipping_date"), "product_id",
        "product_name", "portion_unit", "portion_quantity", F.col("item_cost").alias("cost_ttc"), "method",
        "caliber", delivery_city(F.col("place_description")).alias("city")).distinct()


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sold items of paid or status-less orders with delivery city."""
    return product_sales_of(newest_items(Sources(spark, root).sale_docs))


def sales_by_product_place_of(items: DataFrame) -> DataFrame:
    """Distinct order lines with their products, for all statuses.  Where kept versions hold different
    lines at one position, each has its own row."""
    return items.select(
        "order_id", "line_pos", "product_id", "sale_type", F.col("line_price").alias("unit_price"), "line_count",
        F.col("line_refunded_count").alias("refunded_count"), "rate", "place_id", "place_name", "status").distinct()


def sales_by_product_place(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their products, unit price, refunds, cadence and pickup point."""
    return sales_by_product_place_of(newest_items(Sources(spark, root).sale_docs))


def baskets_by_place_of(items: DataFrame) -> DataFrame:
    """One row per order line with pickup point, unit price and the basket type
    of box lines (the name before its first comma)."""
    rows = items.select(
        "order_id", "line_pos", "updatedat", "line_name",
        F.when(F.col("line_name").startswith("Casier"), text_before(F.col("line_name"), ",")).alias("basket_type"),
        F.col("line_price").alias("unit_price"), "line_count", "place_id", "place_name",
        utc_date(F.col("shipping_at")).alias("shipping_date"))
    value_cols = ["line_name", "basket_type", "unit_price", "line_count", "place_id", "place_name", "shipping_date"]
    picked = pick_one(rows, ["order_id", "line_pos"], [("updatedat", "max")] + [(c, "max") for c in value_cols])
    return picked.select("order_id", "line_pos", *value_cols)


def baskets_by_place(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line with pickup point, unit price and the basket type of box lines (the name before
    its first comma)."""
    return baskets_by_place_of(newest_items(Sources(spark, root).sale_docs))


def _refund_pairs(sale_docs: DataFrame) -> DataFrame:
    refunds = sale_docs.select(
        F.col("_id").alias("order_id"), "updatedat",
        F.explode("payment.refunds.value").alias("refund"),
        F.arrays_zip(F.col("offerings.value.name").alias("line_name"),
                     F.col("offerings.value.refundeditems").alias("refunded")).alias("lines"))
    lines = refunds.select("order_id", "updatedat", "refund", F.explode("lines").alias("line"))
    items = lines.select("order_id", "updatedat", "refund", F.col("line.line_name").alias("line_name"),
                         F.explode("line.refunded.value").alias("item"))
    return items.select(
        "order_id", "updatedat", F.col("refund.nth").alias("refund_nth"), F.col("refund.date").alias("refund_date"),
        F.col("refund.price.ttc").alias("refund_cents"), "line_name",
        F.col("item.paymentrefundnth").alias("item_refund_nth"), F.col("item.reason").alias("reason"),
        F.col("item.returnedcount").alias("returned_count"), F.col("item.price.ttc").alias("item_cents"),
        F.col("item.price.ht").alias("item_net_cents"),
        (F.col("refund.nth") == F.col("item.paymentrefundnth")).alias("numbers_match"))


def partial_refunds_of(sale_docs: DataFrame) -> DataFrame:
    """Each payment refund paired with each refunded item of the same order
    version, with a flag telling whether their refund numbers agree."""
    return _refund_pairs(sale_docs).distinct()


def partial_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Each payment refund paired with each refunded item of the same order version, with a flag telling
    whether their refund numbers agree."""
    return partial_refunds_of(Sources(spark, root).sale_docs)


# Subscription reference statuses meaning the customer chose the box content.
CHOSEN_STATUSES = ("chosen/pre", "chosen/self", "forced/self")


def box_choice_counts_of(items: DataFrame) -> DataFrame:
    """Box orders per shipping time: all, those whose content the customer chose, and the rest.

    An order without a choice status counts in the total only.  One whose kept versions
    differ in shipping time or status counts once under each."""
    status, order = F.col("box_status"), F.col("order_id")
    return items.where("channel = 'combo'").groupBy(F.col("shipping_at").alias("shippingat")).agg(
        F.countDistinct(order).alias("total"),
        F.countDistinct(F.when(status.isin(*CHOSEN_STATUSES), order)).alias("chosen"),
        F.countDistinct(F.when(~status.isin(*CHOSEN_STATUSES), order)).alias("other"))


def box_choice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Box orders per shipping time: all, those whose content the customer chose, and the rest."""
    return box_choice_counts_of(newest_items(Sources(spark, root).sale_docs))


def order_coupon_usage_of(sale_docs: DataFrame) -> DataFrame:
    """Every order version with its coupon fields and a with/without label."""
    coupon = F.col("payment.coupon")
    return sale_docs.select(
        F.col("_id").alias("order_id"), "updatedat", F.col("user._id").alias("user_id"), "channel",
        utc_date(F.col("delivery.shippingat")).alias("shipping_date"),
        coupon["_id"].alias("coupon_id"), coupon["code"].alias("coupon_code"), coupon["type"].alias("coupon_type"),
        coupon["channel"].alias("coupon_channel"), coupon["discountpercentage"].alias("discount_percentage"),
        coupon["discountprice"]["ttc"].alias("discount_cents"),
        F.when(coupon["_id"].isNotNull(), F.lit("with coupon")).otherwise(F.lit("without coupon"))
        .alias("coupon_label")).distinct()


def order_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every order version with its coupon fields and a with/without label."""
    return order_coupon_usage_of(Sources(spark, root).sale_docs)


# --- daily aggregates -------------------------------------------------------

def daily_order_value_of(items: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Orders, revenue and average order value per sale day, by sale type and
    in total ('all'), from line unit prices (line count ignored)."""
    lines = items.select("order_id", "updatedat", "line_pos", "sale_type", "line_price",
                         sale_date(utc_date(F.col("shipping_at")), settings).alias("sale_date")).distinct()
    # Each line counts under its own type and under 'all'.
    tagged = lines.withColumn("sale_type", F.explode(F.array(F.col("sale_type"), F.lit("all")))) \
        .where(F.col("sale_type").isNotNull())
    out = tagged.groupBy("sale_date", "sale_type").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("line_price").alias("cents"))
    return out.select("sale_date", "sale_type", "orders", (F.col("cents") / 100).alias("revenue"),
                      (F.col("cents") / F.col("orders")).alias("aov_cents"))


def daily_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and average order value per sale day, by sale type and in total ('all'), from line unit
    prices (line count ignored)."""
    return daily_order_value_of(newest_items(Sources(spark, root).sale_docs))


def repeat_purchase_of(allocation: DataFrame) -> DataFrame:
    """Box and shop orders per user, labelled single order, shop customer or repeat."""
    rows = allocation.where(F.col("user_id").isNotNull())
    out = rows.groupBy("user_id").agg(
        F.countDistinct(F.when(F.col("sale_type") == "box", F.col("order_id"))).alias("box_orders"),
        F.countDistinct(F.when(F.col("sale_type") == "shop", F.col("order_id"))).alias("shop_orders"),
        F.max(F.when(F.col("sale_type") == "box", F.col("box_nth"))).alias("max_box_nth"))
    label = (F.when(F.col("max_box_nth") == 1, F.lit("single_order"))
             .when(F.col("max_box_nth").isNull(), F.lit("shop_customer")).otherwise(F.lit("repeat")))
    return out.withColumn("label", label)


def repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Box and shop orders per user, labelled single order, shop customer or repeat."""
    return repeat_purchase_of(allocate(newest_items(Sources(spark, root).sale_docs)))


def order_margin():
    """Margin percent: the integer field or the float field, whichever alone is set."""
    return (F.when(F.col("margin_fl").isNull() & F.col("margin").isNotNull(), F.col("margin").cast("double"))
            .when(F.col("margin").isNull() & F.col("margin_fl").isNotNull(), F.col("margin_fl")))


def daily_revenue_of(allocation: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Orders, customers, revenue net of VAT and cost of goods per sale date and
    sale type, in euros.  Cost of goods = (100 - margin) % of the net revenue."""
    rows = allocation.select(
        "order_id", "sale_type", "user_id", "amount_cents", order_margin().alias("margin_pct"),
        sale_date(F.col("shipping_date"), settings).alias("sale_date"))
    out = rows.groupBy("sale_date", "sale_type").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("user_id").alias("customers"),
        F.sum("amount_cents").alias("cents"),
        F.sum((100 - F.col("margin_pct")) / 100 * F.col("amount_cents")).alias("cost_cents"))
    vat = settings.vat_divisor
    return out.select(
        "sale_date", "sale_type", (week_number_sunday(F.col("sale_date")) + 1).alias("week_number"),
        week_monday(F.col("sale_date")).alias("week_start"), "orders", "customers",
        (F.col("cents") / vat / 100).alias("revenue_net"), (F.col("cost_cents") / vat / 100).alias("cogs"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, revenue net of VAT and cost of goods per sale date and sale type, in euros. Cost of
    goods = (100 - margin) % of the net revenue."""
    return daily_revenue_of(allocate(newest_items(Sources(spark, root).sale_docs), paid_only=False))


def regional_revenue_of(allocation: DataFrame, pickup_points: DataFrame, postcode_areas: DataFrame,
                        settings: Settings = DEFAULTS) -> DataFrame:
    """Orders, customers and net revenue per sale date and the pickup point's
    department, region and zone.  An order without box or add-on is a shop order."""
    areas = postcode_areas_by_code(postcode_areas)
    places = pickup_points.select(F.col("_id").alias("place_id"),
                                  place_postcode(F.col("description")).alias("code_postal"))
    place_areas = lookup(places, areas, "code_postal").select("place_id", "department", "region", "zone")
    by_order = Window.partitionBy("order_id")
    rows = allocation.select(
        "order_id", "sale_type", "user_id", "amount_cents", "place_id",
        sale_date(F.col("shipping_date"), settings).alias("sale_date"),
        (F.max(F.col("sale_type").isin("box", "addon").cast("int")).over(by_order) == 0).alias("shop_order"))
    rows = lookup(rows, place_areas, "place_id")
    vat = settings.vat_divisor

    def net(t):
        return (F.sum(F.when(F.col("sale_type") == t, F.col("amount_cents"))) / vat / 100).alias(f"{t}_net")

    return rows.groupBy("sale_date", "department", "region", "zone").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("shop_order"), F.col("order_id"))).alias("shop_orders"),
        F.countDistinct("user_id").alias("customers"), net("box"), net("addon"), net("shop"))


def regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and net revenue per sale date and the pickup point's department, region and zone. An
    order without box or add-on is a shop order."""
    src = Sources(spark, root)
    alloc = allocate(newest_items(src.sale_docs), paid_only=False)
    return regional_revenue_of(alloc, src.pickup_points, src.postcode_areas)


def refund_reasons_monthly_of(sale_docs: DataFrame) -> DataFrame:
    """Per refund month and reason: refunded item pairs, returned items, gross
    and net item amounts, and how many pairs carry matching refund numbers.
    Only pairs whose refund and item numbers agree are counted as money.  The
    newest version of each order counts, with equal items one by one."""
    newest = keep_latest(sale_docs.select("_id", "updatedat", "payment", "offerings").distinct(), ["_id"], "updatedat")
    rows = _refund_pairs(newest).withColumn("month", F.trunc(F.col("refund_date"), "month"))
    matched = F.coalesce(F.col("numbers_match"), F.lit(False))
    return rows.groupBy("month", "reason").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(matched, F.lit(1))).alias("matched_pairs"),
        F.coalesce(F.sum(F.when(matched, F.col("returned_count"))), F.lit(0)).alias("returned_items"),
        F.coalesce(F.sum(F.when(matched, F.col("item_cents"))), F.lit(0)).alias("item_cents"),
        F.coalesce(F.sum(F.when(matched, F.col("item_net_cents"))), F.lit(0)).alias("item_net_cents"))


def refund_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per refund month and reason: refunded item pairs, returned items, gross and net item amounts, and how
    many pairs carry matching refund numbers. Only pairs whose refund and item numbers agree are counted as
    money."""
    return refund_reasons_monthly_of(Sources(spark, root).sale_docs)


def delivery_lead_times_of(sale_docs: DataFrame, within_days: int = 7) -> DataFrame:
    """Per shipping month and order channel, over the newest version of each
    order with a shipping time: orders, mean and longest days from creation
    to shipping, and how many shipped within ``within_days`` days."""
    docs = sale_docs.select(F.col("_id").alias("order_id"), "channel", "createdat", "updatedat",
                            F.col("delivery.shippingat").alias("shippingat"))
    newest = pick_one(docs, ["order_id"], [("updatedat", "max"), ("shippingat", "max"), ("createdat", "max"),
                                           ("channel", "max")])
    rows = newest.where(F.col("shippingat").isNotNull()).select(
        "order_id", "channel", F.trunc(utc_date(F.col("shippingat")), "month").alias("month"),
        F.datediff(utc_date(F.col("shippingat")), utc_date(F.col("createdat"))).alias("lead_days"))
    return rows.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("lead_days").alias("mean_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        F.count(F.when(F.col("lead_days") <= within_days, F.lit(1))).alias("shipped_within_week"))


def delivery_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Orders and days from creation to shipping per shipping month and channel."""
    return delivery_lead_times_of(Sources(spark, root).sale_docs)


def product_refund_rates_of(items: DataFrame) -> DataFrame:
    """Per product, over the newest order versions of every status: order lines
    holding it, lines with refunded units and their share."""
    lines = items.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "order_id", "updatedat", "line_pos",
        (F.coalesce(F.col("line_refunded_count"), F.lit(0)) > 0).alias("refunded"))
    per_line = lines.groupBy("product_id", "order_id", "updatedat", "line_pos").agg(
        F.max("product_name").alias("product_name"), F.max(F.col("refunded").cast("int")).alias("refunded"))
    out = per_line.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.count(F.lit(1)).alias("lines"),
        F.sum("refunded").alias("refunded_lines"))
    return out.withColumn("refund_rate", F.col("refunded_lines") / F.col("lines"))


def product_refund_rates(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, refunded lines and refund rate per product."""
    return product_refund_rates_of(newest_items(Sources(spark, root).sale_docs))
