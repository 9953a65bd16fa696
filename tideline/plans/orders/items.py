"""Order documents flattened to items, newest version per order and sale type.

An order document holds lines (``offerings``) and each line holds items.  A box
order (channel ``combo``) mixes the box line (channel ``combo``) with add-on
lines (channel ``shop``); a shop order holds only shop lines.  Every stored
version of an order is a row of ``sale_docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date, week_monday
from tideline.functions.text import last_chars
from tideline.session import tables_dir
from tideline.sources.readers import read_source
from tideline.sources.sinks import write_table

# Placeholder standing for a NULL sale type in grouping keys ('' is never a type).
_NO_TYPE = ""
# Sale type -> column holding the moment of its newest version.
_NEWEST = {"shop": "newest_shop", "box": "newest_box", "addon": "newest_addon", _NO_TYPE: "newest_other"}


def sale_type(order_channel, line_channel):
    """'shop' for a shop order; in a box order 'box' for the box line and
    'addon' for a shop line; NULL otherwise."""
    return (F.when(order_channel == "shop", F.lit("shop"))
            .when((order_channel == "combo") & (line_channel == "combo"), F.lit("box"))
            .when((order_channel == "combo") & (line_channel == "shop"), F.lit("addon")))


def _line_fields(sale_docs: DataFrame) -> Column:
    """The order's lines as an array of narrow structs.

    Taking each field as ``offerings.value.<field>`` lets the Parquet reader
    skip the line fields no job reads (refunded items among them)."""
    line = "offerings.value."
    return F.arrays_zip(
        F.col(line + "_id").alias("line_id"), F.col(line + "name").alias("line_name"),
        F.col(line + "channel").alias("line_channel"), F.col(line + "count").alias("line_count"),
        F.col(line + "refundedcount").alias("line_refunded_count"),
        F.col(line + "price.ttc").alias("line_price"), F.col(line + "items").alias("items"))


def explode_items(sale_docs: DataFrame) -> DataFrame:
    """Every version of every order at item grain, with the order's fields.

    Grain: (order_id, updatedat, line_pos, item_pos); positions are 1-based.
    Orders or lines with NULL or empty arrays give no rows."""
    docs = sale_docs.select(
        F.col("_id").alias("order_id"), "channel", "createdat", "updatedat",
        F.col("user._id").alias("user_id"), F.col("user.email").alias("user_email"),
        F.col("delivery.shippingat").alias("shipping_at"),
        F.col("delivery.place._id").alias("place_id"), F.col("delivery.place.name").alias("place_name"),
        F.col("delivery.place.description").alias("place_description"),
        F.col("subscription._id").alias("subscription_id"), F.col("subscription.price").alias("subscription_price"),
        F.col("subscription.rate").alias("rate"), F.col("subscription.ref.nth").alias("box_nth"),
        F.col("subscription.ref.status").alias("box_status"),
        F.col("payment.status").alias("status"), F.col("payment.price.ttc").alias("total_ttc"),
        F.col("payment.margin").alias("margin"), F.col("payment.margin__fl").alias("margin_fl"),
        F.col("payment.stripe.customerid").alias("customer"),
        F.col("payment.stripe.subscriptionid").alias("stripe_subscription_id"),
        F.posexplode(_line_fields(sale_docs)).alias("line_pos0", "line"))
    order_cols = [c for c in docs.columns if c not in ("line_pos0", "line")]
    items = docs.select(
        *order_cols, "line_pos0", "line.line_id", "line.line_name", "line.line_channel", "line.line_count",
        "line.line_refunded_count", "line.line_price",
        F.posexplode("line.items").alias("item_pos0", "wrapped_item"))
    items = items.withColumn("item", F.col("wrapped_item.value"))
    return items.select(
        *order_cols,
        (F.col("line_pos0") + 1).cast("int").alias("line_pos"),
        (F.col("item_pos0") + 1).cast("int").alias("item_pos"),
        "line_id", "line_name", "line_channel", "line_count", "line_refunded_count", "line_price",
        F.col("item.product._id").alias("product_id"),
        F.col("item.product.name").alias("product_name"),
        F.col("item.cost.ttc").alias("item_cost"),
        F.col("item.portion.unit").alias("portion_unit"),
        F.col("item.portion.quantity").alias("portion_quantity"),
        F.col("item.meta.method").alias("method"),
        F.col("item.meta.caliber").alias("caliber"),
        F.col("item.meta.display.type").alias("preparation"),
        F.col("item.meta.display.packaging").alias("packaging"),
        F.col("item.supplier.harbor.name").alias("harbor"),
        sale_type(F.col("channel"), F.col("line_channel")).alias("sale_type"))


def newest_versions(sale_docs: DataFrame) -> DataFrame:
    """One narrow row per order: the newest version of each sale type that has items (NULL without one), and
    whether several documents of the order were written at one moment."""
    lines = F.filter(_line_fields(sale_docs), lambda line: F.size(line["items"]) > 0)
    types = F.transform(lines, lambda line: F.coalesce(sale_type(F.col("channel"), line["line_channel"]), F.lit(_NO_TYPE)))
    docs = sale_docs.select(F.col("_id").alias("order_id"), "updatedat", types.alias("types"))
    return docs.groupBy("order_id").agg(
        *[F.max(F.when(F.array_contains("types", name), F.col("updatedat"))).alias(newest) for name, newest in _NEWEST.items()],
        (F.count(F.lit(1)) > F.count_distinct("updatedat")).alias("several_at_once"))


def newest_items(sale_docs: DataFrame) -> DataFrame:
    """Item rows of the newest version of each (order, sale type), ties kept.

    Versions are compared per (order, sale type), so a type that a later
    version removed still comes from the older version.  Exact repeated
    documents count once.  Grain: (order_id, updatedat, line_pos, item_pos)."""
    # The narrow side is hashed, so item rows stream past it and are never sorted or held.  They come out
    # hash-partitioned by order, which the per-(order, type) aggregates and the per-order windows of the
    # allocation reuse.
    versions = newest_versions(sale_docs)
    newest = F.coalesce(*[F.when(F.coalesce("sale_type", F.lit(_NO_TYPE)) == name, F.col(column))
                          for name, column in _NEWEST.items()])

    def items_of(orders: DataFrame) -> DataFrame:
        items = explode_items(sale_docs)
        return items.join(orders.hint("shuffle_hash"), "order_id").where(F.col("updatedat") == newest).select(*items.columns)

    # Only documents written at one moment can repeat each other, so only their rows are compared whole.
    return items_of(versions.where(~F.col("several_at_once"))).unionByName(
        items_of(versions.where("several_at_once")).dropDuplicates())


def order_items(spark: SparkSession, root: str) -> DataFrame:
    """Store, as the current item table, the items of the newest order versions and return them: one row
    per kept (version, line, item)."""
    items = project_order_items(newest_items(read_source(spark, root, "sale_docs")))
    return spark.read.parquet(write_table(items, f"{tables_dir(spark, root)}/order_items"))


def project_order_items(items: DataFrame) -> DataFrame:
    shipping_date = utc_date(F.col("shipping_at"))
    return items.select(
        "order_id", "updatedat", "line_pos", "item_pos", "sale_type", "user_id", "place_id",
        shipping_date.alias("shipping_date"), week_monday(shipping_date).alias("week_start"),
        "line_name", "line_count", "line_price", "product_id",
        F.trim(last_chars(F.col("place_description"), 6)).alias("postcode"))
