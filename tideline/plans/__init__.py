"""Reporting jobs, one sub-package per business domain.

Each job comes in two forms: a pure function of DataFrames (the logic, easy to
compose and to test on hand-built rows) and a function of ``(spark, root)`` that
reads the raw sources under ``root`` and returns the result.  Where an
independent SQL statement can state a result exactly, it is kept as a ``.sql``
file beside the job; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` stored in a plans sub-package."""
    return resources.files(f"tideline.plans.{package}").joinpath(f"{name}.sql").read_text()


def streaming_sql(name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` kept beside the streaming jobs."""
    return resources.files("tideline.streaming").joinpath(f"{name}.sql").read_text()
