"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer down (towards negative infinity) to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def whole_kilometres(metres: Column) -> Column:
    """Convert metres to whole kilometres, rounding half to even.

    Values are rounded to micrometres first so that floating-point summation order cannot affect ties.
    """
    return F.bround(F.round(metres, 6) / 1000)


def format_km(metres: Column) -> Column:
    """Format metres as a string such as ``0.3 km``, rounding half up. Null or non-finite input gives an empty string."""
    km_tenths = F.round(metres / 100).try_cast("decimal(30,0)")
    kilometres = (km_tenths / 10).cast("decimal(30,1)")
    return F.coalesce(F.concat(kilometres.cast("string"), F.lit(" km")), F.lit(""))
