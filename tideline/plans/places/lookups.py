"""Postcode lookup shared by the place and revenue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import last_chars


def postcode_areas_by_code(postcode_areas: DataFrame) -> DataFrame:
    """One row per postcode with the smallest department, region, zone and
    commune among its rows (several communes share a postcode)."""
    return postcode_areas.groupBy("code_postal").agg(
        F.min("nom_departement").alias("department"), F.min("nom_region").alias("region"),
        F.min("zone").alias("zone"), F.min("nom_commune").alias("commune"))


def place_postcode(description):
    """Postcode of an address "n street, city postcode": its last five characters."""
    return last_chars(description, 5)
