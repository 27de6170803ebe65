"""Aggregate expressions for regression metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASETS = ("train", "validation", "test")
METRICS = ("rmse", "mae", "r2")


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def r2(actual: Column, error: Column) -> Column:
    """Return the coefficient of determination, or null if all actual values are equal."""
    unexplained_ratio = F.try_divide(F.avg(error * error), F.var_pop(actual))
    return F.when(F.min(actual) < F.max(actual), 1 - unexplained_ratio)
