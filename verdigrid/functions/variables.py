"""Weather variables: provider name mappings, unit conversions and monthly aggregation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdigrid.functions.nulls import sum_or_zero

# Maps each variable to its short and long names in gridded reanalysis files.
GRIDDED_NAMES = {
    "temperature_2m": ("t2m", "2m_temperature"),
    "precipitation": ("tp", "total_precipitation"),
    "shortwave_radiation": ("ssrd", "surface_solar_radiation_downwards"),
    "soil_moisture_0_to_7cm": ("swvl1", "volumetric_soil_water_layer_1"),
}

# Maps each variable supported by the daily weather API to its series name in that API.
DAILY_NAMES = {
    "temperature_2m": "temperature_2m_max",
    "precipitation": "precipitation_sum",
    "shortwave_radiation": "shortwave_radiation_sum",
}

# Candidate names for a gridded file's time axis, in order of preference.
TIME_AXES = ("time", "valid_time", "datetime")

VARIABLES = tuple(GRIDDED_NAMES)

_ZERO_CELSIUS_IN_KELVIN = 273.15
_MILLIMETRES_PER_METRE = 1000


def resolve_variables(requested: Iterable[str]) -> list[str]:
    """Return the requested variables that are supported, or all variables if none match."""
    requested = set(requested)
    return [name for name in VARIABLES if name in requested] or list(VARIABLES)


def resolve_daily_variables(requested: Iterable[str]) -> list[str]:
    """Return the requested daily API variables, or temperature and precipitation if none match."""
    requested = set(requested)
    return [name for name in DAILY_NAMES if name in requested] or [
        "temperature_2m",
        "precipitation",
    ]


def to_panel_units(variable: str, value: Column) -> Column:
    """Convert kelvin to Celsius or precipitation from m to mm, and alias it as ``variable``."""
    if variable == "temperature_2m":
        value = value - _ZERO_CELSIUS_IN_KELVIN
    elif variable == "precipitation":
        value = value * _MILLIMETRES_PER_METRE
    return value.alias(variable)


def monthly_aggregates(
    variables: Iterable[str], has_rain: Column | None = None
) -> list[Column]:
    """Return hourly-to-monthly aggregates: the sum of precipitation and the mean of the rest.

    A month with only null precipitation values totals 0 mm. If ``has_rain`` is false for all its
    rows, the total is null instead, because the source does not measure precipitation.
    """
    rain = sum_or_zero("precipitation")
    if has_rain is not None:
        rain = F.when(F.bool_or(has_rain), rain)
    return [
        (rain if name == "precipitation" else F.avg(name)).alias(name)
        for name in variables
    ]
