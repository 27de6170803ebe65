"""Vegetation indices, per-area filters and median composites for satellite pixels.

A pixel row is keyed by scene and position; rows with the same key are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions import spectral
from verdigrid.operators.quantiles import compute_exact_quantiles
from verdigrid.operators.skew import split_hot_keys
from verdigrid.workspace import materialize

DEFAULT_CLOUD_LIMIT = 20.0

INDEX_COLUMNS = ("ndvi", "msi")
PIXEL_KEY = ("scene_id", "lon", "lat")


def with_indices(pixels_df: DataFrame) -> DataFrame:
    """Add ``ndvi`` and ``msi`` columns to the pixel table."""
    red = F.col("b4")
    near_infrared = F.col("b8")
    shortwave_infrared = F.col("b11")
    return pixels_df.withColumns(
        {
            "ndvi": spectral.ndvi(red, near_infrared),
            "msi": spectral.msi(near_infrared, shortwave_infrared),
        }
    )


def filter_clear_pixels(
    pixels_df: DataFrame, cloud_limit: float = DEFAULT_CLOUD_LIMIT
) -> DataFrame:
    """Keep pixels from scenes whose cloud cover is non-null and strictly below the limit."""
    return pixels_df.filter(F.col("cloud_pct") < cloud_limit)


def area_cloud_limit() -> Column:
    """Return an area's cloud cover limit in percent, falling back to the default if null."""
    return F.coalesce("cloud_cover_max", F.lit(DEFAULT_CLOUD_LIMIT))


def area_filter_columns() -> list[Column | str]:
    """Return the columns that define an area's pixel filter: its date range and cloud limit."""
    return ["start_date", "end_date", area_cloud_limit().alias("cloud_cover_max")]


def filter_bound_aggregates() -> list[Column]:
    """Return aggregates for the date range and cloud limit that cover all areas in a group."""
    return [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.max(area_cloud_limit()).alias("cloud_cover_max"),
    ]


def pixel_filter(*bounds: Column) -> Column:
    """Build a pixel predicate from a start date, end date and cloud limit.

    The bounds default to the row's own columns. The end date is exclusive.
    """
    start, end, cloud_limit = bounds or map(
        F.col, ("start_date", "end_date", "cloud_cover_max")
    )
    sensed_at = F.col("sensed_at")
    return (sensed_at >= start) & (sensed_at < end) & (F.col("cloud_pct") < cloud_limit)


def global_filter_metrics() -> list[Column]:
    """Return :func:`filter_bound_aggregates` as table metrics for :func:`pixel_pushdown_filter`."""
    return [
        F.min("start_date").cast("string").alias("start_date"),
        F.max("end_date").cast("string").alias("end_date"),
        F.max(area_cloud_limit()).alias("cloud_cover_max"),
    ]


def pixel_pushdown_filter(metrics: Mapping[str, Any]) -> Column:
    """Build a pixel predicate covering all areas, using literals so it is pushed down to the scan."""
    date_bounds = (
        F.lit(metrics[name]).cast("date") for name in ("start_date", "end_date")
    )
    return pixel_filter(*date_bounds, F.lit(metrics["cloud_cover_max"]))


def compute_median_composite(
    pixels_df: DataFrame,
    keys: Sequence[str],
    assign_subgroups: Callable[[DataFrame], DataFrame] = lambda df: df,
    subgroup_keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Compute the distinct pixel row count (``scenes``) and exact median indices per group.

    ``assign_subgroups`` may drop rows, and may assign each row to any number of subgroups by
    adding the ``subgroup_keys`` columns. A typical group has only a few scenes, so it is
    deduplicated and sorted in a single aggregation. Rows with hot keys are deduplicated before
    subgroup assignment and ranked across tasks.
    """
    regular_df, hot_df = split_hot_keys(pixels_df, keys, row_count)
    group_keys = [*keys, *subgroup_keys]
    reading_cols = [
        name for name in (*PIXEL_KEY, *INDEX_COLUMNS) if name not in group_keys
    ]
    median_template = (
        "(get({0}, int((size({0}) - 1) / 2)) + get({0}, int(size({0}) / 2))) / 2 AS {0}"
    )
    # The aggregation is sort-based. A leading hash key resolves nearly all comparisons by itself.
    composites_df = (
        assign_subgroups(regular_df)
        .groupBy(F.xxhash64(*group_keys), *group_keys)
        .agg(F.collect_set(F.struct(*reading_cols)).alias("readings"))
        .selectExpr(
            *group_keys,
            "bigint(size(readings)) AS scenes",
            *(
                f"sort_array(array_compact(readings.{index})) AS {index}"
                for index in INDEX_COLUMNS
            ),
        )
        .selectExpr(*group_keys, "scenes", *map(median_template.format, INDEX_COLUMNS))
    )
    if hot_df is None:
        return composites_df
    hot_values_df = materialize(
        assign_subgroups(hot_df.distinct()).select(*group_keys, *INDEX_COLUMNS)
    )
    hot_medians_df = compute_exact_quantiles(
        hot_values_df, group_keys, INDEX_COLUMNS, [0.5]
    )
    return composites_df.union(
        hot_medians_df.selectExpr(*group_keys, "row_count", "ndvi[0]", "msi[0]")
    )
