"""Zonal statistics for study areas: usable pixel counts per scene and mean indices per cell.

Areas with the same geometry share a footprint. Pixels are joined and pre-aggregated once per
footprint, and each area's own date range and cloud limit are then applied to the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.geometry import PIXEL_DEGREES, format_cell_id
from verdigrid.operators import skew
from verdigrid.operators.boxes import join_points_to_boxes
from verdigrid.operators.grid import compute_grid_layouts
from verdigrid.operators.imagery import (
    INDEX_COLUMNS,
    PIXEL_KEY,
    pixel_filter,
    pixel_pushdown_filter,
    area_filter_columns,
    global_filter_metrics,
    filter_bound_aggregates,
    with_indices,
)
from verdigrid.operators.pairing import salted_join
from verdigrid.workspace import materialize, materialize_with_metrics

# Up to this many areas per footprint, a task can handle the join fan-out without salting.
_SMALL_AREA_COUNT = 16


def count_usable_scene_pixels(areas_df: DataFrame, pixels_df: DataFrame) -> DataFrame:
    """Count pixels per area and scene within the area's bounding box, date range and cloud limit."""
    bbox_renames = {
        "min_lon": "west",
        "max_lon": "east",
        "min_lat": "south",
        "max_lat": "north",
    }
    bbox_cols = list(bbox_renames.values())
    areas_df = areas_df.withColumnsRenamed(bbox_renames).select(
        "area_id", *bbox_cols, *area_filter_columns()
    )
    footprint_index = _FootprintIndex(areas_df, bbox_cols)
    scene_counts_df = (
        footprint_index.pixels_inside(pixels_df)
        .groupBy("footprint", "scene_id", "sensed_at", "cloud_pct")
        .agg(F.count("*").alias("pixels"))
    )
    return (
        footprint_index.for_each_area(scene_counts_df)
        .groupBy("area_id", "scene_id")
        .agg(
            F.min("sensed_at").alias("sensed_on"),
            F.min("cloud_pct").alias("cloud_pct"),
            F.sum("pixels").alias("pixels"),
        )
    )


def compute_zonal_indices(areas_df: DataFrame, pixels_df: DataFrame) -> DataFrame:
    """Compute mean NDVI and MSI per cell and month over pixels that pass the area's filters."""
    # Pad the bounding box by one pixel past the last cell so rounding cannot drop edge pixels.
    grids_df = compute_grid_layouts(areas_df).withColumns(
        {
            "west": F.col("min_lon"),
            "south": F.col("min_lat"),
            "east": F.expr("min_lon + grid_cols * lon_step") + PIXEL_DEGREES,
            "north": F.expr("min_lat + grid_rows * lat_step") + PIXEL_DEGREES,
        }
    )
    layout_cols = [
        "west",
        "east",
        "south",
        "north",
        "lon_step",
        "lat_step",
        "grid_rows",
        "grid_cols",
    ]
    areas_df = grids_df.select("area_id", *layout_cols, *area_filter_columns())
    footprint_index = _FootprintIndex(areas_df, layout_cols)
    cell_day_keys = ["footprint", "grid_row", "grid_col", "sensed_at", "cloud_pct"]
    cell_totals_df = (
        footprint_index.pixels_inside(with_indices(pixels_df), *INDEX_COLUMNS)
        .selectExpr(
            "*",
            "floor((lat - south) / lat_step) AS grid_row",
            "floor((lon - west) / lon_step) AS grid_col",
        )
        .filter("grid_row < grid_rows AND grid_col < grid_cols")
        .groupBy(*cell_day_keys)
        .agg(
            F.count("*").alias("pixels"),
            *(F.sum(index).alias(f"{index}_sum") for index in INDEX_COLUMNS),
            *(F.count(index).alias(f"{index}_count") for index in INDEX_COLUMNS),
        )
    )
    mean_exprs = [
        f"try_divide(sum({index}_sum), sum({index}_count)) AS {index}"
        for index in INDEX_COLUMNS
    ]
    return (
        footprint_index.for_each_area(cell_totals_df)
        .groupBy(
            "area_id",
            format_cell_id("grid_row", "grid_col").alias("cell_id"),
            month_start("sensed_at").alias("obs_date"),
        )
        .agg(F.sum("pixels").alias("pixels"), *map(F.expr, mean_exprs))
    )


class _FootprintIndex:
    """Index of distinct area geometries, each identified by the ``footprint`` column."""

    def __init__(self, areas_df: DataFrame, geometry_cols: list[str]):
        footprints_df = areas_df.groupBy(*geometry_cols).agg(
            F.min("area_id").alias("footprint"),
            F.count("*").alias("areas"),
            *filter_bound_aggregates(),
        )
        footprints_df, self._overall = materialize_with_metrics(
            footprints_df,
            F.expr("sum(areas) AS areas"),
            F.expr("max(areas) AS crowd"),
            *global_filter_metrics(),
        )
        self._shapes = footprints_df.drop("areas")
        self._areas = areas_df.join(
            footprints_df.select(*geometry_cols, "footprint"), geometry_cols
        ).drop(*geometry_cols)

    def pixels_inside(self, pixels_df: DataFrame, *value_cols: str) -> DataFrame:
        """Return each footprint's distinct candidate pixels, with ``sensed_at`` cast to a date."""
        candidates_df = pixels_df.filter(pixel_pushdown_filter(self._overall)).select(
            *PIXEL_KEY,
            F.to_date("sensed_at").alias("sensed_at"),
            "cloud_pct",
            *value_cols,
        )
        return join_points_to_boxes(candidates_df, self._shapes, distinct=True).filter(
            pixel_filter()
        )

    def for_each_area(self, aggregates_df: DataFrame) -> DataFrame:
        """Join each footprint's aggregates to its areas and apply each area's filters.

        When there are many areas, a salted join spreads the fan-out of hot keys across tasks.
        """
        max_fanout = self._overall["crowd"] or 0
        area_count = self._overall["areas"] or 0
        if max_fanout <= _SMALL_AREA_COUNT and area_count <= skew.BROADCAST_ROWS:
            joined_df = aggregates_df.join(F.broadcast(self._areas), "footprint")
        else:
            join_inputs = materialize(aggregates_df), materialize(self._areas)
            joined_df = salted_join(*join_inputs, ["footprint"], keep_unmatched=False)
        return joined_df.filter(pixel_filter())
