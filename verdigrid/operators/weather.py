"""Aggregate hourly or daily weather to monthly values per point and per cell."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.errors import NoWeatherError
from verdigrid.functions.accuracy import mae
from verdigrid.functions.dates import Period, month_start
from verdigrid.functions.geometry import bounding_box
from verdigrid.functions.nulls import sum_or_zero
from verdigrid.functions.variables import (
    DAILY_NAMES,
    GRIDDED_NAMES,
    VARIABLES,
    resolve_daily_variables,
    to_panel_units,
    resolve_variables,
    monthly_aggregates,
)
from verdigrid.operators.grid import get_area_keys, get_cell_keys
from verdigrid.operators.months import fill_missing_months
from verdigrid.operators.nearest import nearest_points, nearest_positions
from verdigrid.operators.series import aggregate_consecutive_runs
from verdigrid.operators.skew import broadcast_if_small
from verdigrid.workspace import materialize_with_metrics

DRY_DAY_THRESHOLD_MM = 1.0

POINT_HOUR_KEY = ("valid_time", "lat", "lon")
POINT_MONTH_KEY = ("obs_date", "lat", "lon")


def normalize_hourly_readings(
    hourly: DataFrame, variables: Iterable[str] = VARIABLES
) -> DataFrame:
    """Convert the requested variables of decoded hourly rows to panel column names and units."""
    short_names = {
        name: GRIDDED_NAMES[name][0] for name in resolve_variables(variables)
    }
    return hourly.select(
        "download_id",
        "valid_time",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        *(
            to_panel_units(name, F.col(short_name))
            for name, short_name in short_names.items()
        ),
    )


def get_latest_revisions(readings: DataFrame) -> DataFrame:
    """Return the latest download's row for each point and hour, including its null values."""
    latest_values = [
        F.max_by(name, "download_id").alias(name)
        for name in _get_variable_columns(readings)
    ]
    return readings.groupBy(*POINT_HOUR_KEY).agg(
        F.max("download_id").alias("download_id"), *latest_values
    )


def point_months(readings: DataFrame) -> DataFrame:
    """Aggregate :func:`normalize_hourly_readings` output per point and month, with hour counts."""
    return (
        get_latest_revisions(readings)
        .groupBy(month_start("valid_time").alias("obs_date"), "lat", "lon")
        .agg(
            F.count("*").alias("hour_count"),
            *monthly_aggregates(_get_variable_columns(readings)),
        )
    )


def merge_files_to_monthly(
    hourly: DataFrame, keys: Sequence[str], variables: Iterable[str] = VARIABLES
) -> DataFrame:
    """Aggregate hourly rows from possibly overlapping files by ``keys``, point and month.

    For each hour and variable, the non-null value with the highest ``file_id`` is used. A file
    therefore overrides only the values it contains, and variables may be split across files.
    """
    variables = resolve_variables(variables)
    latest_values = (
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, file_id)) AS {name}")
        for name in variables
    )
    has_rain = F.bool_or("has_rain").alias("has_rain")
    deduplicated = hourly.groupBy(*keys, *POINT_HOUR_KEY).agg(has_rain, *latest_values)
    by_month = deduplicated.groupBy(
        *keys, month_start("valid_time").alias("obs_date"), "lat", "lon"
    )
    return by_month.agg(*monthly_aggregates(variables, F.col("has_rain")))


def join_nearest_weather(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Join each cell to the weather of the nearest point with data for each month.

    If ``cells`` has ``first_month`` and ``last_month``, only months in that range are returned.
    If ``points`` has ``area_id``, points are matched only to cells in the same area.
    """
    has_month_range = "first_month" in cells.columns
    month_filter = (
        "obs_date BETWEEN first_month AND last_month" if has_month_range else "true"
    )
    points = points.select(
        *get_area_keys(points), *POINT_MONTH_KEY, *_get_variable_columns(points)
    )
    matches = nearest_points(cells, points, month_filter)
    return matches.select(
        *get_cell_keys(cells), "obs_date", "lon", "lat", *_get_variable_columns(points)
    )


def build_gridded_cell_weather(
    cells: DataFrame,
    hourly: DataFrame,
    period: Period,
    variables: Iterable[str] = VARIABLES,
) -> DataFrame:
    """Build monthly weather per cell from the points inside the cells' bounding box.

    Raises :class:`NoWeatherError` if no such point has a row in the period.
    """
    cells, bbox = materialize_with_metrics(cells, *bounding_box())
    in_bounds = hourly.filter(
        period.holds(F.col("valid_time"))
        & F.col("longitude").between(bbox["west"], bbox["east"])
        & F.col("latitude").between(bbox["south"], bbox["north"])
    )
    if in_bounds.isEmpty():
        raise NoWeatherError(
            f"No hourly weather from {period.start} to {period.end} lies within {dict(bbox)}."
        )
    return join_nearest_weather(
        cells, point_months(normalize_hourly_readings(in_bounds, variables))
    )


def build_regional_cell_weather(cells: DataFrame, readings: DataFrame) -> DataFrame:
    """Assign every cell the same monthly weather, aggregated from readings without coordinates."""
    monthly = readings.groupBy(month_start("valid_time").alias("obs_date")).agg(
        *monthly_aggregates(VARIABLES)
    )
    monthly_array = monthly.agg(F.collect_list(F.struct(*monthly.columns))).scalar()
    return cells.select("*", F.inline(monthly_array)).select(
        "cell_id", "obs_date", "lon", "lat", *VARIABLES
    )


def summarize_nearest_points(cells: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the distance, month count and month range for each cell and nearest point.

    A cell's nearest point can differ from month to month, so a cell may have several rows.
    """
    available_points = hourly.select(
        month_start("valid_time").alias("obs_date"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    return (
        nearest_positions(cells, available_points.distinct())
        .groupBy(*cells.columns, "latitude", "longitude", "distance")
        .agg(
            F.sum(F.size("months")).alias("month_count"),
            F.min(F.array_min("months")).alias("first_month"),
            F.max(F.array_max("months")).alias("last_month"),
        )
    )


def compute_hourly_coverage(hourly: DataFrame, period: Period) -> DataFrame:
    """Count the expected, landed, revised and valid hours per point and month of the period."""
    point_key = ["latitude", "longitude"]
    hourly_flags = hourly.groupBy(*point_key, "valid_time").agg(
        F.expr("min(download_id) < max(download_id) AS revised"),
        F.expr("max_by(t2m, download_id) IS NOT NULL AS valid"),
    )
    monthly_counts = hourly_flags.groupBy(
        *point_key, month_start("valid_time").alias("obs_date")
    ).agg(
        F.count("*").alias("landed_hours"),
        F.count_if("revised").alias("revised_hours"),
        F.count_if("valid").alias("valid_hours"),
    )
    count_columns = ["landed_hours", "revised_hours", "valid_hours"]
    return (
        fill_missing_months(monthly_counts, point_key, "obs_date", period)
        .fillna(0, count_columns)
        .selectExpr(
            *point_key,
            "obs_date",
            "24L * day(last_day(obs_date)) AS expected_hours",
            *count_columns,
        )
        .selectExpr("*", "valid_hours / expected_hours AS completeness")
    )


def latest_days(days: DataFrame, *within: str) -> DataFrame:
    """Return the latest response's record for each cell and day.

    ``within`` lists additional grouping columns, which must be determined by the cell and day.
    """
    key = [*get_cell_keys(days), "obs_date", *within]
    latest_values = (
        F.max_by(name, "payload_id").alias(name) for name in days.drop(*key).columns
    )
    return days.groupBy(*key).agg(*latest_values)


def aggregate_daily_weather(
    days: DataFrame, variables: Iterable[str] = VARIABLES
) -> DataFrame:
    """Aggregate daily weather per cell and month. Daily radiation is a total, so it is summed.

    Variables that are not requested are treated as missing. Each response is pre-aggregated by
    month before the shuffle. Daily rows are shuffled only for months in which a response is
    partially superseded, which requires reading ``days`` again.
    """
    excluded_variables = DAILY_NAMES.keys() - resolve_daily_variables(variables)
    days = days.withColumns(
        dict.fromkeys(excluded_variables, F.lit(None).cast("double"))
    )
    days, cell_keys = days.withColumn("month", month_start("obs_date")), get_cell_keys(
        days
    )
    monthly, metrics = materialize_with_metrics(
        _aggregate_responses_by_month(days),
        F.expr("count_if(NOT settled) AS unsettled"),
    )
    if overlap_count := metrics["unsettled"]:
        # Join on hashes so null keys match. The first join avoids parsing other cells' responses.
        overlapping_months = monthly.filter("NOT settled")
        revised_days = days
        for key_hash in (F.xxhash64(*cell_keys), F.xxhash64(*cell_keys, "month")):
            overlap_hashes = broadcast_if_small(
                overlapping_months.select(key_hash.alias("wanted")), overlap_count
            )
            revised_days = revised_days.join(
                overlap_hashes, key_hash == F.col("wanted"), "left_semi"
            )
        unaffected_months = monthly.join(
            overlap_hashes, key_hash == F.col("wanted"), "left_anti"
        )
        monthly = unaffected_months.unionByName(
            _aggregate_responses_by_month(latest_days(revised_days, "month"))
        )
    return monthly.drop("settled").withColumnRenamed("month", "obs_date")


def _aggregate_responses_by_month(days: DataFrame) -> DataFrame:
    """Aggregate weather per cell and ``month``, skipping responses that are fully superseded.

    The result is correct, and flagged ``settled``, if the remaining responses have no duplicate
    days.
    """
    key = [*get_cell_keys(days), "month"]
    responses = days.groupBy(*key, "payload_id").agg(
        F.expr("bit_or(shiftleft(1L, day(obs_date))) AS day_bits"),
        F.count("*").alias("entries"),
        F.count("temperature_2m").alias("temperatures"),
        *(F.first(name).alias(name) for name in ("lon", "lat")),
        *(F.sum(name).alias(name) for name in DAILY_NAMES),
    )
    latest_first = Window.partitionBy(*key).orderBy(F.desc("payload_id"))
    later_days_mask = F.bit_or("day_bits").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        responses.withColumn("later_bits", later_days_mask)
        .filter("later_bits IS NULL OR (day_bits & ~later_bits) != 0")
        .groupBy(*key)
        .agg(
            F.max_by("lon", "payload_id").alias("lon"),
            F.max_by("lat", "payload_id").alias("lat"),
            F.expr(
                "try_divide(sum(temperature_2m), sum(temperatures)) AS temperature_2m"
            ),
            sum_or_zero("precipitation").alias("precipitation"),
            sum_or_zero("shortwave_radiation").alias("shortwave_radiation"),
            F.expr("sum(entries) <=> bit_count(bit_or(day_bits)) AS settled"),
        )
    )


def find_dry_runs(
    days: DataFrame, threshold_mm: float = DRY_DAY_THRESHOLD_MM
) -> DataFrame:
    """Find each cell's runs of consecutive days with precipitation below ``threshold_mm``."""
    dry_days = latest_days(days.drop("lon", "lat", "shortwave_radiation")).filter(
        F.col("precipitation") < threshold_mm
    )
    return aggregate_consecutive_runs(
        dry_days,
        F.unix_date("obs_date"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count("*").alias("day_count"),
        F.max("temperature_2m").alias("max_temperature"),
    )


def compare_weather_sources(current: DataFrame, other: DataFrame) -> DataFrame:
    """Compute the monthly bias and MAE of ``other`` against ``current`` on their shared cells."""
    join_keys = ["cell_id", "lon", "lat", "obs_date"]
    metrics = []
    for name, variable in (
        ("temperature", "temperature_2m"),
        ("precipitation", "precipitation"),
    ):
        difference = F.col(f"other.{variable}") - F.col(f"current.{variable}")
        metrics += [
            F.avg(difference).alias(f"{name}_bias"),
            mae(difference).alias(f"{name}_mae"),
        ]
    matches = current.alias("current").join(
        other.alias("other").hint("merge"), join_keys
    )
    return matches.groupBy("obs_date").agg(F.count("*").alias("cells"), *metrics)


def _get_variable_columns(df: DataFrame) -> Sequence[str]:
    return [name for name in VARIABLES if name in df.columns]
