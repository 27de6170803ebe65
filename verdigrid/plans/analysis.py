"""Jobs for temporal and spatial analysis of vegetation stress in the monthly archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verdigrid.models.zones import assign_zones, build_crop_calendars
from verdigrid.operators import series, stress
from verdigrid.operators.features import FeatureSettings
from verdigrid.operators.gap_fill import fill_from_neighbours
from verdigrid.operators.imagery import INDEX_COLUMNS
from verdigrid.operators.patches import label_patches
from verdigrid.sources.tables import read_table

__all__ = [
    "series_gaps",
    "gap_filled_series",
    "spatial_gap_fill",
    "ndvi_anomalies",
    "cell_trends",
    "lag_correlations",
    "cell_rain_response",
    "naive_forecast_skill",
    "stress_shares",
    "stress_spells",
    "stress_transitions",
    "stress_patches",
    "cell_zones",
]


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's missing months, which misalign row-based lags and targets."""
    return series.audit_gaps(_read_cell_history(spark, data_dir))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous monthly NDVI series per cell for charts, interpolating cloudy months."""
    return series.interpolate_gaps(_read_cell_history(spark, data_dir))


def spatial_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each month's NDVI map by propagating values from neighbouring clear cells."""
    return fill_from_neighbours(_read_cell_history(spark, data_dir))


def ndvi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare NDVI with the same month of other years, to separate stress from seasonality."""
    return series.compute_seasonal_anomalies(_read_cell_history(spark, data_dir))


def cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's long-term NDVI and MSI slopes, to detect greening or drying land."""
    return series.compute_yearly_trends(
        _read_cell_history(spark, data_dir), INDEX_COLUMNS
    )


def lag_correlations(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = FeatureSettings.lags
) -> DataFrame:
    """Correlate vegetation with lagged rain and temperature anomalies, to guide lag selection."""
    variables = ["precipitation", "temperature_2m"]
    return series.compute_anomaly_correlations(
        _read_cell_history(spark, data_dir), variables, lags
    )


def cell_rain_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-cell linear regression of NDVI on the previous month's rain and temperature."""
    return series.fit_weather_regression(_read_cell_history(spark, data_dir))


def naive_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal errors of two naive forecasts, as baselines for model evaluation."""
    return series.compute_naive_forecast_errors(_read_cell_history(spark, data_dir))


def stress_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of the region in each NDVI and MSI stress class."""
    return stress.compute_class_shares(_read_cell_history(spark, data_dir))


def stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's runs of consecutive stressed months, with their severity and rainfall."""
    return stress.find_stressed_runs(_read_cell_history(spark, data_dir))


def stress_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition probabilities between stress classes, by season."""
    return stress.count_class_transitions(_read_cell_history(spark, data_dir))


def stress_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label connected patches of stressed cells per month, to tell drought from isolated stress."""
    return label_patches(_read_cell_history(spark, data_dir))


def cell_zones(spark: SparkSession, data_dir: str, zones: int = 6) -> DataFrame:
    """Cluster cells by crop calendar, so that stress can be compared across similar land."""
    return assign_zones(
        build_crop_calendars(_read_cell_history(spark, data_dir)), zones
    )


def _read_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_history")
