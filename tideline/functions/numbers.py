"""Numeric helpers: rounding of float results and money units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Float sums carry noise in the last bits (0.05 may come out as
# 0.049999999999999996); rounding first to this many places makes exact
# halves exact again before the final half-away-from-zero rounding.
NOISE_PLACES = 9


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero as on exact decimals, returned as a double."""
    return F.round(F.round(x, NOISE_PLACES).cast(f"decimal(38,{NOISE_PLACES})"), places).cast("double")


def cents_to_euros(cents: Column) -> Column:
    return cents / 100


def decimal_text(x: Column) -> Column:
    """A double as its shortest decimal text, never in scientific notation."""
    text = x.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]*?[1-9])0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)
