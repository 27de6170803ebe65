"""Jobs that aggregate raw weather data to monthly values per cell, and diagnostic reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.dates import DEFAULT_PERIOD, Period
from verdigrid.functions.variables import VARIABLES
from verdigrid.operators import weather
from verdigrid.operators.grid import get_distinct_cells
from verdigrid.plans.ingest import file_point_months, screen_payloads
from verdigrid.plans.stages import WEATHER, StageStore
from verdigrid.sources.imports import normalize_imports
from verdigrid.sources.payloads import parse_payloads, payload_days
from verdigrid.sources.tables import read_table

__all__ = [
    "weather_stage_hourly",
    "weather_stage_daily",
    "weather_stage_files",
    "point_months",
    "weather_without_coordinates",
    "nearest_weather_point",
    "hourly_completeness",
    "weather_source_comparison",
    "dry_spells",
]


def weather_stage_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    period: Period = DEFAULT_PERIOD,
    variables: Iterable[str] = VARIABLES,
) -> DataFrame:
    """Step 2 (gridded source): write each cell's monthly weather from its nearest grid point.

    Unknown variables are ignored. Raises ``NoWeatherError`` if no month of the period has data.
    """
    return StageStore(spark, out_dir, force).ensure(
        WEATHER, lambda: _build_gridded_weather(spark, data_dir, period, variables)
    )


def weather_stage_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Step 2 (daily source): write monthly weather per cell, quarantining invalid payloads."""
    stage_store = StageStore(spark, out_dir, force)

    def build() -> DataFrame:
        parsed_df = screen_payloads(
            read_table(spark, data_dir, "daily_payloads"), stage_store
        )
        return weather.aggregate_daily_weather(payload_days(parsed_df))

    return stage_store.ensure(WEATHER, build)


def weather_stage_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Step 2 (monthly files): decode the downloads and write each cell's nearest-point weather.

    Where files overlap, each hour and variable comes from the largest id that has a value for it.
    Raises ``NoWeatherError`` if no file can be decoded.
    """
    stage_store = StageStore(spark, out_dir, force)

    def build() -> DataFrame:
        points_df = file_point_months(
            read_table(spark, data_dir, "weather_files"), stage_store
        )
        return weather.join_nearest_weather(_read_cells(spark, data_dir), points_df)

    return stage_store.ensure(WEATHER, build)


def point_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly weather per weather grid point, before it is joined to cells."""
    hourly_df = read_table(spark, data_dir, "weather_hourly")
    return weather.point_months(weather.normalize_hourly_readings(hourly_df))


def weather_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every cell the regional monthly weather from imports that have no coordinates."""
    readings_df = normalize_imports(read_table(spark, data_dir, "weather_imports"))
    regional_df = readings_df.filter("lat IS NULL AND lon IS NULL")
    return weather.build_regional_cell_weather(
        _read_cells(spark, data_dir), regional_df
    )


def nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather points matched to each cell, with their distance and month count."""
    hourly_df = read_table(spark, data_dir, "weather_hourly")
    return weather.summarize_nearest_points(_read_cells(spark, data_dir), hourly_df)


def hourly_completeness(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the hours received, revised and with a temperature value, per point and month."""
    return weather.compute_hourly_coverage(
        read_table(spark, data_dir, "weather_hourly"), period
    )


def weather_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell weather from the daily source against the gridded source, by month."""
    gridded_df = _build_gridded_weather(
        spark, data_dir, DEFAULT_PERIOD, ["temperature_2m", "precipitation"]
    )
    return weather.compare_weather_sources(
        gridded_df,
        weather.aggregate_daily_weather(_read_daily_weather(spark, data_dir)),
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's runs of consecutive dry days, as a drought indicator."""
    return weather.find_dry_runs(_read_daily_weather(spark, data_dir))


def _build_gridded_weather(
    spark: SparkSession, data_dir: str, period: Period, variables: Iterable[str]
) -> DataFrame:
    hourly_df = read_table(spark, data_dir, "weather_hourly")
    return weather.build_gridded_cell_weather(
        _read_cells(spark, data_dir), hourly_df, period, variables
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_cells(read_table(spark, data_dir, "index_readings"))


def _read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_days(parse_payloads(read_table(spark, data_dir, "daily_payloads")))
