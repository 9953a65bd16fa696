"""Access to nested documents and key/value parameter arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unwrap(arr: Column) -> Column:
    """App-database arrays wrap each element as {value: element}; drop the wrapper."""
    return F.transform(arr, lambda x: x["value"])


def first_param(params: Column, key: str) -> Column:
    """The first element of a key/value parameter array with this exact key
    (NULL when the key is absent; later repeats are ignored)."""
    return F.get(F.filter(params, lambda p: p["key"] == F.lit(key)), 0)


def param_string(params: Column, key: str) -> Column:
    return first_param(params, key)["value"]["string_value"]


def param_int(params: Column, key: str) -> Column:
    return first_param(params, key)["value"]["int_value"]


def element(arr: Column, index: int, strict: bool = False) -> Column:
    """Zero-based array element.  Strict access fails on an index out of
    range (ANSI mode); lenient access gives NULL."""
    return arr[index] if strict else F.get(arr, index)
