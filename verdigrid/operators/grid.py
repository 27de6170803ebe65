"""Build the lon/lat grid for each study area and the months in its date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_starts
from verdigrid.functions.geometry import (
    DEGREES_PER_KM,
    bounding_box,
    format_cell_id,
    parse_cell_id,
)
from verdigrid.operators.skew import spread, with_group_aggregates
from verdigrid.workspace import materialize

DEFAULT_GRID_KM = 1.0

CELL_COLUMNS = ("cell_id", "lon", "lat")

_HAS_CELLS_PREDICATE = (
    "lat_step > 0 AND lon_step > 0 AND grid_rows > 0 AND grid_cols > 0"
)


def compute_grid_layouts(areas_df: DataFrame) -> DataFrame:
    """Add grid step sizes in degrees and row and column counts, dropping areas with no cells."""
    return _with_grid_layout(areas_df).filter(_HAS_CELLS_PREDICATE)


def validate_areas(areas_df: DataFrame) -> DataFrame:
    """Return each area's cell count, month count and status (the first failed check, or ``ok``).

    A month counts only if its first day is in the date range, so a short range may have none.
    """
    month_count = F.array_size(month_starts(F.col("start_date"), F.col("end_date")))
    counts_df = _with_grid_layout(areas_df).withColumns(
        {
            "cells": F.expr(f"if({_HAS_CELLS_PREDICATE}, grid_rows * grid_cols, 0)"),
            "months": F.coalesce(month_count, F.lit(0)).cast("long"),
        }
    )
    status_expr = """CASE
        WHEN (min_lon < max_lon AND min_lat < max_lat) IS NOT TRUE THEN 'bad_bounds'
        WHEN cells = 0 THEN 'bad_grid_size'
        WHEN end_date < start_date THEN 'bad_period'
        WHEN months = 0 THEN 'no_month_start'
        ELSE 'ok' END AS status"""
    return counts_df.selectExpr("area_id", "area_name", status_expr, "cells", "months")


def build_grid_cells(areas_df: DataFrame) -> DataFrame:
    """Return one row per cell with its ID, grid position, centre and grid layout columns.

    Grid rows are repartitioned before being exploded into cells, so a very large area is not
    processed by a single task.
    """
    grid_rows_df = compute_grid_layouts(areas_df).selectExpr(
        "*", "explode(sequence(0, int(grid_rows) - 1)) AS grid_row"
    )
    cells_df = spread(grid_rows_df, "area_id", "grid_row").selectExpr(
        "*", "explode(sequence(0, int(grid_cols) - 1)) AS grid_col"
    )
    return cells_df.withColumns(
        {
            "cell_id": format_cell_id("grid_row", "grid_col"),
            "lon": _cell_centre("lon", "grid_col"),
            "lat": _cell_centre("lat", "grid_row"),
        }
    )


def build_cell_boxes(areas_df: DataFrame) -> DataFrame:
    """Return each cell's bounds and centre. The last row and column may extend past the area."""
    return build_grid_cells(areas_df).selectExpr(
        "area_id",
        "cell_id",
        "grid_row",
        "grid_col",
        "min_lon + grid_col * lon_step AS west",
        "min_lon + grid_col * lon_step + lon_step AS east",
        "min_lat + grid_row * lat_step AS south",
        "min_lat + grid_row * lat_step + lat_step AS north",
        "lon",
        "lat",
    )


def explode_area_months() -> Column:
    """Explode an area into one row per month whose first day is in its date range."""
    return F.explode(month_starts(F.col("start_date"), F.col("end_date")))


def build_monthly_requests(areas_df: DataFrame) -> DataFrame:
    """Build a weather request per area and month: its days and the cell centres' bounding box."""
    area_months_df = compute_grid_layouts(areas_df).select(
        "area_id",
        explode_area_months().alias("month_start"),
        "end_date",
        _cell_centre("lat", "grid_rows - 1").alias("north"),
        _cell_centre("lon", "0").alias("west"),
        _cell_centre("lat", "0").alias("south"),
        _cell_centre("lon", "grid_cols - 1").alias("east"),
    )
    month_end = F.least(F.last_day("month_start"), "end_date")
    all_days = F.split(F.lit(",".join(f"{day:02}" for day in range(1, 32))), ",")
    return area_months_df.select(
        "area_id",
        "month_start",
        F.add_months("month_start", 1).alias("next_month"),
        month_end.alias("month_end"),
        F.slice(all_days, 1, F.dayofmonth(month_end)).alias("day_list"),
        "north",
        "west",
        "south",
        "east",
    )


def get_distinct_cells(readings_df: DataFrame) -> DataFrame:
    """Return the distinct cells with coordinates. An ID with two positions counts as two cells."""
    return readings_df.select(*CELL_COLUMNS).dropna().distinct()


def get_cell_date_ranges(panel_df: DataFrame) -> DataFrame:
    """Return the ``first_month`` and ``last_month`` of each cell in a monthly table."""
    return panel_df.groupBy(*get_cell_keys(panel_df), "lon", "lat").agg(
        F.min("obs_date").alias("first_month"), F.max("obs_date").alias("last_month")
    )


def build_cell_registry(readings_df: DataFrame) -> DataFrame:
    """List cells that have coordinates, with row count, positions per ID and overall bounding box."""
    valid_df = readings_df.select(*CELL_COLUMNS).dropna()
    cells_df = materialize(
        valid_df.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("readings"))
    )
    bbox = cells_df.agg(F.struct(*bounding_box())).scalar()
    counts_df = with_group_aggregates(
        cells_df, ["cell_id"], {"positions": F.count("*")}
    )
    return counts_df.withColumn("box", bbox).select(*counts_df.columns, "box.*")


def get_area_keys(df: DataFrame) -> list[str]:
    """Return ``["area_id"]`` if the column exists, else ``[]``. Cell IDs repeat across areas."""
    return ["area_id"] if "area_id" in df.columns else []


def get_cell_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a cell in ``df``."""
    return [*get_area_keys(df), "cell_id"]


def with_grid_position(panel_df: DataFrame) -> DataFrame:
    """Parse ``cell_id`` into ``grid_row`` and ``grid_col``, dropping rows that fail to parse."""
    row, col = parse_cell_id("cell_id")
    return panel_df.withColumns({"grid_row": row, "grid_col": col}).filter(
        "grid_row IS NOT NULL"
    )


def downsample_grid(
    panel_df: DataFrame, factor: int, measures: Sequence[str]
) -> DataFrame:
    """Compute monthly means over square blocks of ``factor`` by ``factor`` cells."""
    grouped_blocks = with_grid_position(panel_df).groupBy(
        F.expr(f"int(grid_row DIV {factor:d}) AS block_row"),
        F.expr(f"int(grid_col DIV {factor:d}) AS block_col"),
        "obs_date",
    )
    return grouped_blocks.agg(
        F.count("*").alias("cells"), *(F.avg(name).alias(name) for name in measures)
    )


def _with_grid_layout(areas_df: DataFrame) -> DataFrame:
    """Add layout columns. Longitude steps widen with latitude to keep cells square on the ground."""
    lat_step = F.coalesce("grid_size_km", F.lit(DEFAULT_GRID_KM)) * DEGREES_PER_KM
    return (
        areas_df.withColumn("lat_step", lat_step)
        .selectExpr("*", "lat_step / cos(radians((min_lat + max_lat) / 2)) AS lon_step")
        .selectExpr(
            "*",
            "ceil(try_divide(max_lat - min_lat, lat_step)) AS grid_rows",
            "ceil(try_divide(max_lon - min_lon, lon_step)) AS grid_cols",
        )
    )


def _cell_centre(axis: str, index_expr: str) -> Column:
    return F.expr(f"min_{axis} + ({index_expr} + 0.5D) * {axis}_step")
