"""Compare patch labelling and gap filling with brute force, using small tiles to exercise tile boundaries."""

import random
from statistics import fmean

import pytest

from tests.support import assert_rows_equal, month, create_df
from verdigrid.operators.gap_fill import fill_from_neighbours
from verdigrid.operators.patches import label_patches

LARGE_GRID_INDEX = 999_999_998


def make_panel(spark, grids):
    rows = [
        (name(cell), month(m), ndvi)
        for m, grid in enumerate(grids)
        for cell, ndvi in grid.items()
    ]
    rows += [("cell_01_1", month(0), 0.1), ("elsewhere", month(99), 0.1)]
    return create_df(spark, "cell_id string, obs_date date, ndvi double", rows)


def name(cell):
    return "cell_{}_{}".format(*cell)


def neighbours(cell):
    row, col = cell
    return [(row - 1, col), (row + 1, col), (row, col - 1), (row, col + 1)]


def square(side):
    return [(row, col) for row in range(side) for col in range(side)]


def reference_patches(ndvi):
    unvisited = {
        cell for cell, value in ndvi.items() if value is not None and value <= 0.3
    }
    while unvisited:
        patch = [unvisited.pop()]
        for cell in patch:
            adjacent = unvisited.intersection(neighbours(cell))
            unvisited -= adjacent
            patch += adjacent
        summary = name(min(patch)), len(patch), fmean(ndvi[cell] for cell in patch)
        yield from ((name(cell), *summary) for cell in patch)


def reference_spread_waves(cells, ndvi):
    known = {cell: (value, 0) for cell, value in ndvi.items() if value is not None}
    for iteration in range(1, len(cells) + 1):
        neighbour_values = {
            c: [known[n][0] for n in neighbours(c) if n in known]
            for c in cells - set(known)
        }
        newly_filled = {
            cell: (fmean(values), iteration)
            for cell, values in neighbour_values.items()
            if values
        }
        if not newly_filled:
            break
        known |= newly_filled
    return [(name(cell), *known.get(cell, (None, None))) for cell in cells]


@pytest.mark.parametrize("tile_bits", [1, 8])
def test_label_patches_matches_flood_fill(spark, tile_bits):
    rng = random.Random(7)
    random_grid = {
        cell: rng.choice([None, 0.31, 0.3, 0.1, -0.2]) for cell in square(20)
    }
    serpentine_grid = {
        (r, c): 0.2
        for r, c in square(20)
        if r % 2 == 0 or c == (19 if r % 4 == 1 else 0)
    }
    boundary = 2**29
    large_index_grid = {
        (LARGE_GRID_INDEX, LARGE_GRID_INDEX): 0.1,
        (LARGE_GRID_INDEX, LARGE_GRID_INDEX + 1): 0.2,
        (boundary - 1, 5): 0.1,
        (boundary, 5): 0.3,
    }
    grids = [random_grid, serpentine_grid, large_index_grid, {(0, 0): 0.9}]
    expected = [
        (month(m), *row)
        for m, grid in enumerate(grids)
        for row in reference_patches(grid)
    ]
    assert_rows_equal(label_patches(make_panel(spark, grids), tile_bits), expected)


@pytest.mark.parametrize("tile_side, waves_per_pass", [(5, 4), (256, 32)])
def test_gap_filling_matches_breadth_first_fill(spark, tile_side, waves_per_pass):
    rng = random.Random(8)
    sampled_cells = [cell for cell in square(12) if rng.random() < 0.85]
    grids = [
        {cell: rng.choice([None, None, None, rng.random()]) for cell in sampled_cells},
        {sampled_cells[0]: 0.2, sampled_cells[9]: 0.8},
        {
            (LARGE_GRID_INDEX, LARGE_GRID_INDEX): 0.5,
            (LARGE_GRID_INDEX + 1, LARGE_GRID_INDEX): None,
        },
        {sampled_cells[0]: None},
    ]
    cells = set().union(*grids)
    expected = [
        (month(m), *row)
        for m, grid in enumerate(grids)
        for row in reference_spread_waves(cells, grid)
    ]
    assert_rows_equal(
        fill_from_neighbours(make_panel(spark, grids), tile_side, waves_per_pass),
        expected,
    )
