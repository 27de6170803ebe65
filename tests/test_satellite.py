import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    write_input_file,
    table_to_rows,
    run_sql,
)
from verdigrid.jobs import get_all_jobs
from verdigrid.plans import maintenance, satellite
from verdigrid.plans.stages import SATELLITE, StageStore
from verdigrid.sql_twins import load_sql_query

CENTRE = 0.0049


def area(area_id=1, start=date(2021, 1, 1), end=date(2021, 3, 10), **overrides):
    """Build a study area row, by default a single cell centred on ``CENTRE`` in longitude and latitude."""
    bbox = {"min_lon": 0.0004, "max_lon": 0.005, "min_lat": 0.0004, "max_lat": 0.005}
    return {
        "area_id": area_id,
        "start_date": start,
        "end_date": end,
        **bbox,
        **overrides,
    }


def make_pixel(scene_id, sensed_at, red, near=3.0, cloud=0.0, lon=CENTRE, lat=CENTRE):
    return scene_id, sensed_at, sensed_at, cloud, lon, lat, red, near, 6.0, 0


@pytest.fixture
def odd_imagery(tmp_path):
    january = datetime(2021, 1, 5)
    areas = [
        area(),
        area(2, start=date(2021, 1, 2), cloud_cover_max=50.0),
        area(3, grid_size_km=0.0),
        area(4, max_lon=-1.0),
        area(5, end=date(2020, 1, 1)),
    ]
    pixels = [
        *[make_pixel(1, january, 1.0)] * 3,
        make_pixel(2, january, 3.0),
        make_pixel(3, january, 0.0, cloud=20.0),
        make_pixel(4, january, 0.0, cloud=NAN),
        make_pixel(5, january, 0.0, cloud=None),
        make_pixel(6, january, -1.0, near=1.0),
        make_pixel(7, january, NAN, near=0.0),
        make_pixel(8, january, 0.0, lon=0.005, lat=0.0004),
        make_pixel(8, january, 2.0, lon=0.009),
        make_pixel(9, datetime(2021, 3, 10), 0.0),
        *(
            make_pixel(10 + n, datetime(2021, 3, 9, 23, 59), float(n), cloud=30.0)
            for n in range(11)
        ),
    ]
    write_input_file(tmp_path, "study_areas", areas)
    return write_input_file(tmp_path, "band_pixels", pixels)


def test_composites_handle_edge_case_pixels(spark, odd_imagery, as_if_huge):
    stage_df = satellite.satellite_stage(spark, odd_imagery)
    assert_rows_equal(
        stage_df.select("area_id", "obs_date", "ndvi", "msi"),
        [
            (1, date(2021, 1, 1), 0.25, 2.0),
            (1, date(2021, 2, 1), None, None),
            (1, date(2021, 3, 1), None, None),
            (2, date(2021, 2, 1), None, None),
            (2, date(2021, 3, 1), -0.25, 2.0),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "study_area_validation",
        "scene_selection",
        "cell_zonal_indices",
        "scene_quality",
        "cloud_limit_sweep",
    ],
)
def test_pixel_jobs_match_sql_on_edge_cases(spark, odd_imagery, name):
    assert_matches_sql(
        getattr(satellite, name)(spark, odd_imagery), load_sql_query(name), odd_imagery
    )


@pytest.fixture
def shared_ground(tmp_path):
    """Write study areas that share one pixel and have random date ranges around a year boundary."""
    rng = random.Random(3)
    base_time = datetime(2023, 11, 1)

    def random_timestamp(min_days=0, max_days=95):
        return base_time + timedelta(
            days=rng.randint(min_days, max_days), hours=rng.choice([0, 12])
        )

    areas = [
        area(
            n,
            random_timestamp(0, 35).date(),
            random_timestamp(20).date(),
            cloud_cover_max=rng.choice([None, 50.0]),
        )
        for n in range(200)
    ]
    pixels = [
        make_pixel(n, random_timestamp(), rng.random(), cloud=rng.uniform(0, 60))
        for n in range(150)
    ]
    write_input_file(tmp_path, "study_areas", areas)
    return write_input_file(tmp_path, "band_pixels", pixels + pixels[:40])


@pytest.mark.parametrize(
    "name", ["satellite_stage", "late_scene_upsert", "study_area_validation"]
)
def test_overlapping_areas_apply_their_own_date_and_cloud_filters(
    spark, shared_ground, name
):
    assert_matches_sql(
        get_all_jobs()[name](spark, shared_ground), load_sql_query(name), shared_ground
    )


def test_skewed_pixel_joins_to_all_matching_areas(spark, shared_ground, as_if_huge):
    stage_df = satellite.satellite_stage(spark, shared_ground)
    assert_matches_sql(stage_df, load_sql_query("satellite_stage"), shared_ground)


def test_grid_row_count_rounds_up_when_just_above_an_integer(spark, tmp_path):
    bbox = {"min_lon": 68.0, "max_lon": 71.5, "min_lat": 24.0, "max_lat": 28.5}
    data_dir = write_input_file(
        tmp_path, "study_areas", [area(grid_size_km=25.0, **bbox)]
    )
    cells_pdf = satellite.grid_cells(spark, data_dir).toPandas()
    assert (len(cells_pdf), cells_pdf.grid_row.max(), cells_pdf.grid_col.max()) == (
        21 * 14,
        20,
        13,
    )


def test_late_scene_upsert_is_idempotent_and_matches_full_build(
    spark, tiny_data, tmp_path
):
    table = StageStore(spark, str(tmp_path)).table(SATELLITE)
    for is_rerun in (False, True):
        changes_df = maintenance.late_scene_upsert(spark, tiny_data, str(tmp_path))
        assert changes_df.where("NOT ndvi <=> old_ndvi").isEmpty() == is_rerun
        assert_matches_sql(table.read(), load_sql_query("satellite_stage"), tiny_data)
    assert table.manifest().partitions["obs_date=2021-01-01"] == [1]
    assert table.manifest().written_partitions == []


def test_approx_scene_quantiles_stay_within_rank_error(spark, small_data):
    sql = f"SELECT scene_id, list(ndvi) FROM ({load_sql_query('indexed_pixels')})"
    ndvi_by_scene = dict(
        table_to_rows(run_sql(f"{sql} WHERE ndvi IS NOT NULL GROUP BY 1", small_data))
    )
    actual = table_to_rows(satellite.approx_scene_quantiles(spark, small_data))
    assert {row[0]: row[1] for row in actual} == {
        scene_id: len(values) for scene_id, values in ndvi_by_scene.items()
    }
    for scene_id, count, *estimates in actual:
        for probability, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                np.less(ndvi_by_scene[scene_id], estimate).sum()
                <= (probability + 0.002) * count + 1
            )
            assert (
                np.greater(ndvi_by_scene[scene_id], estimate).sum()
                <= (1 - probability + 0.002) * count + 1
            )


def test_approx_pixel_coverage_is_close_to_exact_counts(spark, small_data):
    sql = """
        SELECT period, [count(*), count(DISTINCT (lon, lat)), count(DISTINCT scene_id)]
        FROM (SELECT *, unnest([strftime(sensed_at, '%Y-%m'), strftime(sensed_at, '%Y'), 'all'])
                        AS period FROM band_pixels WHERE cloud_pct < 20)
        GROUP BY period"""
    expected = dict(table_to_rows(run_sql(sql, small_data)))
    actual = {
        row[0]: row[1:]
        for row in table_to_rows(satellite.approx_pixel_coverage(spark, small_data))
    }
    assert actual.keys() == expected.keys()
    for period, (row_count, *estimates) in actual.items():
        assert row_count == expected[period][0]
        assert estimates == pytest.approx(expected[period][1:], rel=0.03, abs=1)
