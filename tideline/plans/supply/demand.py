"""Units of each product needed in coming weeks, forecast from past weeks.

Several simple forecasts are made for every week: the mean or the median of the last weeks.
For each week the one is used that was closest, over all products, in the weeks before it.
So past weeks show how good the forecasts would have been, as none sees its own week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import lit_date, week_monday
from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources
from tideline.sources.sinks import materialized

AS_OF = dt.date(2024, 12, 30)
PAST_WEEKS, COMING_WEEKS = 12, 4
# Weeks that a forecast looks back, and weeks over which forecasts are compared.
MEANS, MEDIANS, TRIAL_WEEKS = (1, 2, 4, 8, 13), (3, 5, 9, 13), 8
_LONGEST = max(MEANS + MEDIANS)


def weekly_units_of(sale_docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Units per product and shipping week (``week_start``, a Monday) of orders shipped before ``as_of``.

    The newest version of each order counts if it is paid or has no payment status.  A line
    counts once for each product that it holds."""
    line = F.arrays_zip(F.col("offerings.value.count").alias("units"), F.col("offerings.value.items").alias("items"))
    held = F.transform(line, lambda x: F.struct(
        x["units"].alias("units"), F.array_distinct(F.transform(x["items"], lambda i: i["value"]["product"]["_id"])).alias("products")))
    orders = pick_one(sale_docs.select(
        F.col("_id").alias("order_id"), "updatedat", F.col("payment.status").alias("status"),
        F.col("delivery.shippingat").alias("shipped"), held.alias("lines")), ["order_id"], [("updatedat", "max")])
    due = orders.where((F.col("status").isNull() | (F.col("status") == "paid")) & (F.to_date("shipped") < lit_date(as_of)))
    lines = due.select(week_monday(F.to_date("shipped")).alias("week_start"), F.explode("lines").alias("line"))
    products = lines.select("week_start", F.explode("line.products").alias("product_id"), "line.units")
    return products.where("product_id is not null").groupBy("product_id", "week_start").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"))


def _forecasts(week: Column) -> Column:
    """All forecasts for the week at 0-based position ``week`` of ``history``, as (method, forecast)."""
    def last(weeks: int) -> Column:
        return F.slice("history", week - weeks + 1, F.lit(weeks))

    means = {f"mean {n}": F.aggregate(last(n), F.lit(0.0), lambda total, x: total + x) / n for n in MEANS}
    medians = {f"median {n}": F.sort_array(last(n))[n // 2].cast("double") for n in MEDIANS}
    return F.array(*[F.struct(F.lit(name).alias("method"), value.alias("forecast")) for name, value in (means | medians).items()])


def product_demand_forecast_of(weekly: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecasts for the last complete weeks before ``as_of``, beside the units sold, and for the
    coming ones, where ``units`` is NULL.

    A week has a row for every product sold in an earlier week (coming weeks: before
    ``as_of``).  Per product only a history of some months is kept, however many orders there are."""
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    length = PAST_WEEKS + TRIAL_WEEKS + _LONGEST
    weeks = [this_week - dt.timedelta(weeks=length - i) for i in range(length)]
    recent = F.when(F.col("week_start") >= lit_date(weeks[0]), F.struct("week_start", "units"))
    products = weekly.groupBy("product_id").agg(F.min("week_start").alias("first_week"),
                                                F.map_from_entries(F.collect_list(recent)).alias("sold"))
    history = F.array(*[F.coalesce(F.try_element_at("sold", lit_date(week)), F.lit(0)) for week in weeks])
    products = products.select("product_id", "first_week", history.alias("history"))
    tried = products.withColumn("week", F.explode(F.sequence(F.lit(_LONGEST), F.lit(length))))
    tried = tried.withColumn("week_start", F.date_add(lit_date(weeks[0]), F.col("week") * 7)).where(
        (F.col("week") == length) | (F.col("first_week") < F.col("week_start")))
    tried = materialized(tried.select(
        "product_id", "week", "week_start", F.get("history", F.col("week")).alias("units"),
        F.inline(_forecasts(F.col("week")))), "forecasts")
    # The week that a method is chosen for comes after those it is tried on.
    errors = tried.where("units is not null").groupBy("week", "method").agg(F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("error"))
    chosen = errors.select("method", "error", F.explode(F.sequence(F.col("week") + 1, F.col("week") + TRIAL_WEEKS)).alias("week")).groupBy(
        "week", "method").agg(F.sum("error").alias("error")).groupBy("week").agg(
        F.min_by("method", F.struct("error", "method")).alias("best"))
    best = tried.where(F.col("week") >= length - PAST_WEEKS).join(F.broadcast(chosen), "week", "left").where(
        F.col("method") == F.coalesce("best", F.lit(f"mean {MEANS[0]}")))
    first_coming = this_week if as_of == this_week else this_week + dt.timedelta(weeks=1)
    coming = F.sequence(lit_date(first_coming), lit_date(first_coming + dt.timedelta(weeks=COMING_WEEKS - 1)), F.expr("interval 7 days"))
    return best.select("product_id", F.explode(F.when(F.col("week") == length, coming).otherwise(F.array("week_start"))).alias("week_start"),
                       "units", "forecast")


def product_demand_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units of each product forecast for the past twelve weeks and the coming four."""
    return product_demand_forecast_of(weekly_units_of(Sources(spark, root).sale_docs, as_of), as_of)
