import math
import random

import pytest

from tests.support import assert_rows_equal, month, create_df
from verdigrid.operators.boxes import join_points_to_boxes


def make_grid_with_gaps():
    """Return query points and monthly grids.

    The query points include some on and some midway between grid points. The months contain the
    full grid, the grid with a corner removed, and a single point.
    """
    grid = [(x / 8, y / 8) for x in range(-10, 10) for y in range(-10, 10)]
    monthly_points = [grid, [(x, y) for x, y in grid if x + y < -0.2], grid[:1]]
    return [
        (x / 16, y / 16) for x in range(-24, 24, 3) for y in range(-24, 24, 5)
    ], monthly_points


def make_distant_clusters():
    rng = random.Random(2)

    def make_cluster(lon, lat, stddev, count):
        return [(rng.gauss(lon, stddev), rng.gauss(lat, stddev)) for _ in range(count)]

    monthly_points = [
        make_cluster(70, 25, 0.1, 200) + make_cluster(-100, -30, 20, 60),
        make_cluster(0, 0, 1, 80),
    ]
    return make_cluster(70, 25, 0.2, 40) + make_cluster(0, 0, 40, 80), monthly_points


def make_grid_with_varying_coverage():
    """Return query points and a random grid sample per month, so ties and near ties vary by month."""
    rng = random.Random(4)
    query_points, (grid, *_) = make_grid_with_gaps()
    return query_points, [
        rng.sample(grid, count) for count in (390, 300, 200, 200, 60, 12, 2)
    ]


def test_point_in_box_join_handles_any_box_size(spark, as_if_huge):
    rng = random.Random(3)
    points = [(rng.randint(-40, 40) / 8, rng.randint(-40, 40) / 8) for _ in range(300)]
    boxes = [(-180.0, 180.0, -90.0, 90.0), (1.0, -1.0, 0.0, 1.0)]
    for (lon, lat), size in zip(points, [0, 0.001, 0.125, 1, 3] * 4):
        boxes.append((lon, lon + size, lat - size, lat))
    actual_df = join_points_to_boxes(
        create_df(spark, "lon double, lat double", points),
        create_df(spark, "west double, east double, south double, north double", boxes),
    )
    expected = [
        (lon, lat, west, east, south, north)
        for lon, lat in points
        for west, east, south, north in boxes
        if west <= lon <= east and south <= lat <= north
    ]
    assert_rows_equal(actual_df, expected)
