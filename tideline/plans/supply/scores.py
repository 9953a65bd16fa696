"""Quality scores of baskets and sold item variants.

The score lookup rates product names ("Note Nageoire"), catch methods ("Note
Hameçon") and preparations ("Note Lame") from 0 to 5.  Texts are matched
trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.numbers import round_half_up
from tideline.operators.joins import lookup
from tideline.plans.orders.items import newest_items
from tideline.sources.readers import Sources

# Score dimension -> marker contained in the lookup's type column.
DIMENSIONS = {"product": "Nageoire", "method": "Hameçon", "preparation": "Lame"}


def _norm(c):
    return F.lower(F.trim(c))


def score_rows(quality_scores: DataFrame) -> DataFrame:
    """Score lookup keyed by (dimension, normalized text); a row whose type
    names several dimensions counts in each."""
    dim = F.explode(F.array(*[F.when(F.col("type").contains(marker), F.lit(name))
                              for name, marker in DIMENSIONS.items()]))
    rows = quality_scores.select(dim.alias("dimension"), _norm(F.col("product")).alias("key"), "score")
    return rows.where(F.col("dimension").isNotNull())


def item_weight(unit, quantity, caliber):
    """Weight of an item for averaging: pieces count by their mean caliber
    ("200/400" -> 300, '+' ignored), dozens as 1000/12 per unit, others as is."""
    parts = F.split(F.replace(caliber, F.lit("+"), F.lit("")), "/", -1)
    low = F.get(parts, 0).try_cast("double")
    high = F.get(parts, 1).try_cast("double")
    mean_caliber = F.when(F.size(parts) >= 2, (low + high) / 2).otherwise(low)
    return (F.when(unit == "piece", quantity * mean_caliber)
            .when(unit == "pieceAsDozen", quantity * 1000 / 12)
            .otherwise(quantity))


def basket_scores_of(items: DataFrame, quality_scores: DataFrame) -> DataFrame:
    """Per order and sale type, weighted product, method and preparation scores
    (1 decimal) and their sum.  Unscored items still add their weight; several
    matching score rows each count."""
    base = items.select(
        "order_id", "sale_type",
        F.coalesce(item_weight(F.col("portion_unit"), F.col("portion_quantity"), F.col("caliber")),
                   F.lit(0.0)).alias("weight"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), _norm(F.col(c)).alias("key"))
                            for d, c in (("product", "product_name"), ("method", "method"),
                                         ("preparation", "preparation"))])).alias("probe"))
    base = base.select("order_id", "sale_type", "weight", "probe.dimension", "probe.key")
    scored = lookup(base, score_rows(quality_scores), ["dimension", "key"])
    sums = []
    for d in DIMENSIONS:
        this = F.col("dimension") == d
        sums.append(round_half_up(F.try_divide(F.sum(F.when(this, F.col("weight") * F.col("score"))),
                                         F.sum(F.when(this, F.col("weight")))), 1).alias(f"{d}_score"))
    out = scored.groupBy("order_id", "sale_type").agg(*sums)
    total = F.col("product_score") + F.col("method_score") + F.col("preparation_score")
    return out.withColumn("total_score", total)


def basket_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per order and sale type, weighted product, method and preparation scores (1 decimal) and their sum.
    Unscored items still add their weight; several matching score rows each count."""
    src = Sources(spark, root)
    return basket_scores_of(newest_items(src.sale_docs), src.quality_scores)


def product_variants_of(items: DataFrame, quality_scores: DataFrame) -> DataFrame:
    """Distinct sold item variants (paid or status-less orders) with unit price,
    the smallest matching score per dimension and a lower-case variant key."""
    paid = items.where(F.col("status").isNull() | (F.col("status") == "paid"))
    rows = paid.select("product_id", "product_name", "caliber", "method", "preparation", "packaging", "harbor",
                       F.col("line_price").alias("unit_price"))
    best = score_rows(quality_scores).groupBy("dimension", "key").agg(F.min("score").alias("score"))
    for d, c in (("product", "product_name"), ("method", "method"), ("preparation", "preparation")):
        dim = best.where(F.col("dimension") == d).select(F.col("key").alias(f"{d}_key"),
                                                          F.col("score").alias(f"{d}_score"))
        rows = lookup(rows.withColumn(f"{d}_key", _norm(F.col(c))), dim, f"{d}_key").drop(f"{d}_key")
    parts = [F.col(c) for c in ("product_id", "product_name", "caliber", "method", "preparation", "packaging",
                                "harbor")]
    key = F.lower(F.concat(*[x for p in parts for x in (p, F.lit("_"))][:-1]))
    return rows.select(key.alias("variant_key"), "product_id", "product_name", "caliber", "method", "preparation",
                       "packaging", "harbor", "unit_price", "product_score", "method_score",
                       "preparation_score").distinct()


def product_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sold item variants (paid or status-less orders) with unit price, the smallest matching score
    per dimension and a lower-case variant key."""
    src = Sources(spark, root)
    return product_variants_of(newest_items(src.sale_docs), src.quality_scores)
