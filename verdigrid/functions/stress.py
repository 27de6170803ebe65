"""Vegetation stress classes, identified by their map colour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLORS = ("green", "yellow", "red")
UNCLASSIFIED_COLOR = "blue"

# Class thresholds: exclusive lower bounds for NDVI, exclusive upper bounds for MSI.
NDVI_GREEN, NDVI_YELLOW = 0.5, 0.3
MSI_GREEN, MSI_YELLOW = 1.0, 2.0


def stress_color(value: Column, index: str = "ndvi") -> Column:
    """Classify an NDVI or MSI value by colour. Nulls are red; other measures are unclassified."""
    if index == "ndvi":
        healthy = value > NDVI_GREEN
        moderate = value > NDVI_YELLOW
    elif index == "msi":
        healthy = value < MSI_GREEN
        moderate = value < MSI_YELLOW
    else:
        return F.lit(UNCLASSIFIED_COLOR)
    return F.when(healthy, "green").when(moderate, "yellow").otherwise("red")


def is_stressed(ndvi: Column) -> Column:
    """Test whether NDVI is in the red class. The result is null if NDVI is null."""
    return ndvi <= NDVI_YELLOW


def marker_label(value: Column, index: str) -> Column:
    """Format a label such as ``NDVI: 0.412``, rounding the exact binary value half to even."""
    # Java treats 0.0005 as a rounding tie, although the double is slightly above the midpoint.
    corrected = F.when(F.abs(value) == 0.0005, value * 2).otherwise(value)
    formatted = F.call_function("format_number", corrected, F.lit("0.000"))
    return F.concat(F.lit(f"{index.upper()}: "), F.coalesce(formatted, F.lit("nan")))
