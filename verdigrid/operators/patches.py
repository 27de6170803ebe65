"""Connected-component labeling of stressed cells into patches, which may span the whole grid.

Each month's grid is partitioned into square tiles, and each task labels the local components
(``piece``) of one tile. Components that touch across tile borders are then merged hierarchically
in progressively larger blocks of tiles. The merge rounds process only border edges, never cells,
and the number of rounds is logarithmic in the grid width regardless of patch shape.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.geometry import format_cell_id
from verdigrid.functions.stress import is_stressed
from verdigrid.operators.grid import with_grid_position
from verdigrid.operators.skew import spread, with_group_aggregates
from verdigrid.shipping import register_pickle_by_value
from verdigrid.workspace import materialize

register_pickle_by_value(__name__)

TILE_BITS = 8
"""Tiles are ``2**TILE_BITS`` cells wide."""

_BITS_PER_LEVEL = 2

# Cells are encoded as row * _ROW_STRIDE + column, so they sort in row-major order.
_ROW_STRIDE = 1 << 31


def label_patches(panel: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Label each stressed row with its patch's ID (the first cell's ID), size and mean NDVI."""
    stressed = with_grid_position(panel.filter(is_stressed(F.col("ndvi")))).selectExpr(
        "obs_date",
        "grid_row",
        "grid_col",
        "ndvi",
        f"shiftright(grid_row, {tile_bits}) AS tile_row",
        f"shiftright(grid_col, {tile_bits}) AS tile_col",
    )
    tile_keys = ["obs_date", "tile_row", "tile_col"]
    schema = "obs_date date, grid_row int, grid_col int, ndvi double, piece bigint"
    cells = materialize(
        spread(stressed, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_label_tile, schema)
    )

    components = cells.groupBy("obs_date", "piece").agg(
        F.count("*").alias("cells"), F.sum("ndvi").alias("ndvi")
    )
    patches = with_group_aggregates(
        materialize(
            _merge_components(
                components, _find_border_edges(cells, tile_bits), tile_bits
            )
        ),
        ["obs_date", "patch"],
        {"patch_cells": F.sum("cells"), "patch_total": F.sum("ndvi")},
    )
    first_cell = F.expr(f"patch DIV {_ROW_STRIDE}"), F.expr(f"patch % {_ROW_STRIDE}")
    return cells.join(patches, ["obs_date", "piece"]).select(
        "obs_date",
        format_cell_id("grid_row", "grid_col").alias("cell_id"),
        format_cell_id(*first_cell).alias("patch_id"),
        "patch_cells",
        F.expr("patch_total / patch_cells AS patch_ndvi"),
    )


def _find_border_edges(cells: DataFrame, tile_bits: int) -> DataFrame:
    """Return edges between components ``one`` and ``other`` that touch across a tile border.

    ``level`` is the first merge level at which both sides of the border are in the same block.
    """
    tile_size = 1 << tile_bits
    directions = (
        "inline(array(struct(1 AS down, 0 AS across), struct(0 AS down, 1 AS across)))"
    )
    tile_offset = f"(down * grid_row + across * grid_col) % {tile_size}"
    directed_cells = cells.selectExpr("*", directions)
    before_border = directed_cells.filter(
        f"{tile_offset} = {tile_size - 1}"
    ).selectExpr(
        "obs_date",
        "down",
        "grid_row + down AS row",
        "grid_col + across AS col",
        "piece AS one",
    )
    after_border = directed_cells.filter(f"{tile_offset} = 0").selectExpr(
        "obs_date", "down", "grid_row AS row", "grid_col AS col", "piece AS other"
    )
    # A border before position p is inside a block of width 2**b if p has under b trailing zeros.
    border = "if(down = 1, row, col)"
    level = f"int(ceil((bit_count({border} ^ ({border} - 1)) - {tile_bits}) / {_BITS_PER_LEVEL}))"
    return before_border.join(
        after_border, ["obs_date", "down", "row", "col"]
    ).selectExpr("obs_date", "row", "col", "one", "other", f"{level} AS level")


def _merge_components(
    components: DataFrame, links: DataFrame, tile_bits: int
) -> DataFrame:
    """Add a ``patch`` column with the smallest component label reachable through ``links``."""
    links = materialize(links)
    components = components.withColumn("patch", F.col("piece"))
    for level in sorted(
        row.level for row in links.select("level").distinct().collect()
    ):
        block_bits = tile_bits + level * _BITS_PER_LEVEL
        block_links = links.filter(F.col("level") == level).selectExpr(
            "obs_date",
            f"shiftright(bigint(row), {block_bits}) AS block_row",
            f"shiftright(bigint(col), {block_bits}) AS block_col",
            "one",
            "other",
        )
        label_map = materialize(
            block_links.distinct()
            .groupBy("obs_date", "block_row", "block_col")
            .applyInArrow(
                _merge_block_components, "obs_date date, old bigint, new bigint"
            )
        )
        components = _remap_labels(components, "patch", label_map)
        remaining = links.filter(F.col("level") > level)
        links = materialize(
            _remap_labels(
                _remap_labels(remaining, "one", label_map), "other", label_map
            )
        )
    return components


def _remap_labels(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = df.join(
        label_map.withColumnRenamed("old", column), ["obs_date", column], "left"
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _label_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("grid_row", "ascending"), ("grid_col", "ascending")])
    cells = (
        tile["grid_row"].to_numpy().astype(np.int64) * _ROW_STRIDE
        + tile["grid_col"].to_numpy()
    )
    neighbors = np.concatenate([cells + 1, cells + _ROW_STRIDE])
    neighbor_idx = np.searchsorted(cells, neighbors).clip(max=len(cells) - 1)
    matches = np.flatnonzero(cells[neighbor_idx] == neighbors)
    roots = _find_component_roots(
        len(cells), matches % len(cells), neighbor_idx[matches]
    )
    return tile.drop_columns(["tile_row", "tile_col"]).append_column(
        "piece", [cells[roots]]
    )


def _merge_block_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    labels, node_idx = np.unique(endpoints, return_inverse=True)
    merged_labels = labels[_find_component_roots(len(labels), *np.split(node_idx, 2))]
    changed = merged_labels != labels
    dates = pa.repeat(links["obs_date"][0], int(changed.sum()))
    return pa.table(
        {"obs_date": dates, "old": labels[changed], "new": merged_labels[changed]}
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
