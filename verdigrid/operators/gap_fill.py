"""Fill cloud gaps in monthly grids by iteratively propagating values from cloud-free cells.

In each iteration (the ``wave`` column), an empty cell takes the mean of its filled 4-connected
neighbours. Values propagate one cell per iteration, so a tile with a halo of n cells can run n
iterations independently and still be exact. One shuffle therefore advances the whole grid by n
iterations, and later passes process only the remaining empty cells and the frontier around them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.geometry import format_cell_id
from verdigrid.operators.grid import with_grid_position
from verdigrid.operators.skew import spread
from verdigrid.shipping import register_pickle_by_value
from verdigrid.workspace import materialize_with_metrics

register_pickle_by_value(__name__)

TILE_SIDE = 256
ITERATIONS_PER_PASS = 32

_FILL_SCHEMA = "obs_date date, grid_row int, grid_col int, ndvi double, wave int"


def fill_from_neighbours(
    panel_df: DataFrame,
    tile_side: int = TILE_SIDE,
    iterations_per_pass: int = ITERATIONS_PER_PASS,
) -> DataFrame:
    """Return every cell and month with its NDVI and the iteration that filled it (0 if measured).

    Both are null for cells that are not connected to any measured cell.
    """
    gridded_df = with_grid_position(panel_df)
    months = gridded_df.agg(F.collect_set("obs_date")).scalar()
    cells_df = spread(gridded_df.select("grid_row", "grid_col").distinct())
    cell_months_df = cells_df.select(
        F.explode(months).alias("obs_date"), "grid_row", "grid_col"
    )
    measured_df = gridded_df.filter("ndvi IS NOT NULL").selectExpr(
        *cell_months_df.columns, "ndvi", "0 AS wave"
    )
    active_df = measured_df.unionByName(cell_months_df, allowMissingColumns=True)

    finalized_dfs, iterations_done = [], 0
    while True:
        pass_df = _run_fill_pass(
            active_df, tile_side, iterations_done, iterations_per_pass
        )
        filled_df, metrics = materialize_with_metrics(
            pass_df, F.max("wave").alias("last_wave")
        )
        iterations_done += iterations_per_pass
        if metrics["last_wave"] != iterations_done:
            break
        finalized_dfs.append(filled_df.filter(F.col("wave") < iterations_done))
        active_df = filled_df.filter(
            F.coalesce("wave", F.lit(iterations_done)) == iterations_done
        )

    return reduce(DataFrame.union, finalized_dfs, filled_df).select(
        "obs_date",
        format_cell_id("grid_row", "grid_col").alias("cell_id"),
        "ndvi",
        F.col("wave").alias("fill_round"),
    )


def _run_fill_pass(
    cells_df: DataFrame, tile_side: int, iterations_done: int, num_iterations: int
) -> DataFrame:
    """Replicate each cell to its own tile and any tile whose halo covers it, then fill each tile."""
    for axis in ("row", "col"):
        first_tile, last_tile = (
            f"floor((grid_{axis} {sign} {num_iterations}) / {tile_side})"
            for sign in "-+"
        )
        cells_df = cells_df.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    tile_keys = ["obs_date", "tile_row", "tile_col"]
    grouped_tiles = spread(
        cells_df.filter("tile_row >= 0 AND tile_col >= 0"), *tile_keys
    ).groupBy(*tile_keys)
    iterations = range(iterations_done + 1, iterations_done + num_iterations + 1)
    return grouped_tiles.applyInArrow(
        lambda table: _fill_tile(table, tile_side, iterations), _FILL_SCHEMA
    )


def _fill_tile(cells: pa.Table, tile_side: int, iterations: range) -> pa.Table:
    """Run the fill iterations on a tile and its halo, and return the cells excluding the halo."""
    rows = cells["grid_row"].to_numpy()
    cols = cells["grid_col"].to_numpy()
    row_offset, col_offset = rows.min(), cols.min()
    rows, cols = rows - row_offset, cols - col_offset
    cell_exists = np.zeros((rows.max() + 1, cols.max() + 1), bool)
    cell_exists[rows, cols] = True

    has_value = cells["wave"].is_valid().to_numpy()
    filled_cells = cells.filter(has_value)
    values = np.zeros(cell_exists.shape)
    fill_iteration = np.full(cell_exists.shape, -1, np.int32)
    values[rows[has_value], cols[has_value]] = filled_cells["ndvi"].to_numpy()
    fill_iteration[rows[has_value], cols[has_value]] = filled_cells["wave"].to_numpy()

    for iteration in iterations:
        neighbour_counts = _sum_neighbours((fill_iteration >= 0).astype(np.int8))
        fill_mask = cell_exists & (fill_iteration < 0) & (neighbour_counts > 0)
        if not fill_mask.any():
            break
        values[fill_mask] = (
            _sum_neighbours(values)[fill_mask] / neighbour_counts[fill_mask]
        )
        fill_iteration[fill_mask] = iteration

    rows, cols = np.nonzero(cell_exists)
    tile_row = cells["tile_row"][0].as_py()
    tile_col = cells["tile_col"][0].as_py()
    in_tile = ((rows + row_offset) // tile_side == tile_row) & (
        (cols + col_offset) // tile_side == tile_col
    )
    rows, cols = rows[in_tile], cols[in_tile]
    null_mask = fill_iteration[rows, cols] < 0
    return pa.table(
        {
            "obs_date": pa.repeat(cells["obs_date"][0], len(rows)),
            "grid_row": pa.array(rows + row_offset, pa.int32()),
            "grid_col": pa.array(cols + col_offset, pa.int32()),
            "ndvi": pa.array(values[rows, cols], mask=null_mask),
            "wave": pa.array(fill_iteration[rows, cols], mask=null_mask),
        }
    )


def _sum_neighbours(grid: np.ndarray) -> np.ndarray:
    padded = np.pad(grid, 1)
    return padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
