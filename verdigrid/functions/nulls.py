"""Missing-value handling. Inputs may use null or NaN; the readers normalise both to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it in aggregates."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))
