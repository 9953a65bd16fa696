"""Pickup points: conformed directory, dimension with regions, CRM views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import days_between, lit_date, months_between_calendar, utc_date, years_between_calendar
from tideline.functions.numbers import decimal_text
from tideline.functions.text import blank_to_null
from tideline.operators.joins import lookup
from tideline.operators.versions import pick_one
from tideline.plans.places.lookups import place_postcode, postcode_areas_by_code
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources

# Service day of a point from its first opening day and its shipping delay
# (days between the warehouse's shipment and the point's opening).
SERVICE_DAY_SAME = {"Monday": "Tuesday", "Tuesday": "Tuesday", "Wednesday": "Wednesday",
                    "Thursday": "Thursday", "Friday": "Friday", "Saturday": "Saturday"}
SERVICE_DAY_NEXT = {"Monday": "Tuesday", "Tuesday": "Wednesday", "Wednesday": "Thursday",
                    "Thursday": "Friday", "Friday": "Tuesday", "Saturday": "Tuesday"}


def _day_map(day, mapping):
    expr = None
    for k, v in mapping.items():
        expr = (F.when(day == k, F.lit(v)) if expr is None else expr.when(day == k, F.lit(v)))
    return expr


def service_day(first_day, delay):
    return (F.when(delay == 0, _day_map(first_day, SERVICE_DAY_SAME))
            .when(delay == 1, _day_map(first_day, SERVICE_DAY_NEXT)))


def place_directory_of(pickup_points: DataFrame) -> DataFrame:
    """One row per pickup point: flattened shipping and closing, first opening
    day, blanks as NULL, postcode and service day."""
    first_day = F.get(F.col("openings"), 0)["value"]["day"]
    return pickup_points.select(
        F.col("_id").alias("place_id"), "name", "description",
        place_postcode(F.col("description")).alias("postcode"), "email", "phone", "lat", "lng",
        blank_to_null(F.col("storage")).alias("storage"), blank_to_null(F.col("icebox")).alias("icebox"),
        blank_to_null(F.col("comment")).alias("comment"), F.col("shipping.delay").alias("delay"),
        F.col("shipping.company").alias("company"), first_day.alias("first_day"),
        service_day(first_day, F.col("shipping.delay")).alias("service_day"),
        F.col("closing.reason").alias("closing_reason"), F.col("closing.from").alias("closing_from"),
        F.col("closing.to").alias("closing_to"))


def place_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per pickup point: flattened shipping and closing, first opening day, blanks as NULL, postcode
    and service day."""
    return place_directory_of(Sources(spark, root).pickup_points)


def place_dimension_of(pickup_points: DataFrame, postcode_areas: DataFrame, as_of: dt.date,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """One row per point with department, region, zone, geocode, age, phone
    and whether it is the home-delivery pseudo point."""
    points = pick_one(pickup_points.select("_id", "name", "description", "lat", "lng", "phone", "createdat"),
                      ["_id"], [("name", "max"), ("createdat", "max"), ("description", "max")])
    points = points.withColumn("code_postal", place_postcode(F.col("description")))
    areas = postcode_areas_by_code(postcode_areas)
    joined = lookup(points, areas, "code_postal")
    created = utc_date(F.col("createdat"))
    today = lit_date(as_of)
    return joined.select(
        F.col("_id").alias("place_id"), "name", F.col("code_postal").alias("postcode"), "department", "region",
        "zone", F.concat(decimal_text(F.col("lat")), F.lit(","), decimal_text(F.col("lng"))).alias("geocode"),
        F.concat(F.lit(settings.phone_prefix), F.substring(F.col("phone"), 2, 9)).alias("phone"),
        days_between(created, today).alias("age_days"), months_between_calendar(created, today).alias("age_months"),
        years_between_calendar(created, today).alias("age_years"),
        F.when(F.col("name").contains("Livraison"), F.lit("home")).otherwise(F.lit("pickup")).alias("delivery_type"))


def place_dimension(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """One row per point with department, region, zone, geocode, age, phone and whether it is the home-delivery
    pseudo point."""
    src = Sources(spark, root)
    return place_dimension_of(src.pickup_points, src.postcode_areas, as_of)


def crm_places_of(pickup_points: DataFrame) -> DataFrame:
    """The most recently created point per e-mail text (NULL e-mails form one group)."""
    picked = pick_one(pickup_points.select("email", "_id", "name", "description", "createdat"), ["email"],
                      [("createdat", "max"), ("_id", "max")])
    return picked.select("email", F.col("_id").alias("place_id"), "name", "description", "createdat")


def crm_places(spark: SparkSession, root: str) -> DataFrame:
    """The most recently created point per e-mail text (NULL e-mails form one group)."""
    return crm_places_of(Sources(spark, root).pickup_points)
