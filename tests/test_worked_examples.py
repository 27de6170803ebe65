"""Check jobs against hand-computed results, covering ties, missing months and class thresholds."""

import math
from datetime import date, datetime

from tests.support import NAN, assert_rows_equal, write_input_file, month
from verdigrid.plans import analysis, panel, reruns, satellite, weather

JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, number, 1) for number in (1, 2, 3, 4))


def archive(data_dir, series, **extra_columns):
    """Write ``cell_history`` from each cell's NDVI by month index, plus columns shared by all."""
    rows = [
        {
            "cell_id": cell_id,
            "obs_date": month(month_index),
            "lon": 0.0,
            "lat": 0.0,
            "ndvi": ndvi,
        }
        | {name: values.get(month_index) for name, values in extra_columns.items()}
        for cell_id, ndvi_by_month in series.items()
        for month_index, ndvi in ndvi_by_month.items()
    ]
    return write_input_file(data_dir, "cell_history", rows)


def make_pixel(scene_id, lon, b4, b8, b11=None, cloud=0.0, qa60=0, lat=0.0):
    sensed_at = datetime(2021, 1, 5, 10)
    return scene_id, sensed_at, sensed_at, cloud, lon, lat, b4, b8, b11, qa60


def area(area_id, west=0.0, cell_km=1.0, start=JANUARY, end=date(2021, 1, 31)):
    """Build a single-cell study area on the equator, centred 0.0045 degrees from its corner."""
    return (
        area_id,
        f"area {area_id}",
        west,
        west + 0.005,
        -0.001,
        0.001,
        cell_km,
        start,
        end,
        None,
    )


def test_series_gaps(spark, tmp_path):
    series = {"a": dict.fromkeys([0, 3, *range(5, 17)], NAN), "lone": {2: 0.5}}
    assert_rows_equal(
        analysis.series_gaps(spark, archive(tmp_path, series)),
        [
            ("a", 14, month(0), month(16), 3, 2, 2, 2),
            ("lone", 1, month(2), month(2), 0, 0, 0, 0),
        ],
    )


def test_gap_filled_series(spark, tmp_path):
    series = {"a": {0: None, 1: 0.2, 2: NAN, 4: 0.8, 5: None}, "blank": {0: NAN}}
    expected = [(1, 0.2, False), (2, 0.4, True), (3, 0.6, True), (4, 0.8, False)]
    filled = analysis.gap_filled_series(spark, archive(tmp_path, series))
    assert_rows_equal(
        filled, [("a", month(month_index), *rest) for month_index, *rest in expected]
    )


def test_ndvi_anomalies(spark, tmp_path):
    series = {"a": {0: 0.2, 12: 0.4, 24: 1.0, 36: NAN, 1: 0.5}}
    assert_rows_equal(
        analysis.ndvi_anomalies(spark, archive(tmp_path, series)).drop("cell_id"),
        [
            (month(0), 0.2, 2, 0.7, -0.5, 0.0),
            (month(12), 0.4, 2, 0.6, -0.2, 0.25),
            (month(24), 1.0, 2, 0.3, 0.7, 1.0),
            (month(1), 0.5, 0, None, None, None),
        ],
    )


def test_cell_trends(spark, tmp_path):
    series = {"rising": {0: 0.1, 6: 0.2, 7: NAN, 24: 0.5}, "flat": {6: 0.3, 7: 0.3}}
    trends = analysis.cell_trends(spark, archive(tmp_path, series, msi={0: 1.0}))
    assert_rows_equal(trends, [("rising", 3, 0.2, 1, None), ("flat", 2, 0.0, 0, None)])


def test_lag_correlations(spark, tmp_path):
    series = {"a": {0: None, 1: 0.6, 12: None, 13: 0.2}}
    drivers = {
        "precipitation": {0: 90.0, 12: 10.0},
        "temperature_2m": {0: 20.0, 12: 20.0},
    }
    result = analysis.lag_correlations(
        spark, archive(tmp_path, series, **drivers)
    ).collect()
    assert len(result) == 10
    paired = [tuple(row) for row in result if row.pairs]
    assert_rows_equal(
        paired, [("precipitation", 1, 2, 1.0), ("temperature_2m", 1, 2, None)]
    )


def test_cell_rain_response(spark, tmp_path):
    rain = dict(enumerate([0.0, 10, 0, 20]))
    temperature = dict(enumerate([0.0, 0, 10, 10]))
    series = {
        "a": dict(enumerate([None, 0.3, 0.4, 0.1, 0.3])),
        "few": {0: 0.1, 1: 0.2, 3: 0.3},
    }
    data_dir = archive(tmp_path, series, precipitation=rain, temperature_2m=temperature)
    expected = [("a", 4, 0.3, 0.01, -0.02), ("few", 1, None, None, None)]
    assert_rows_equal(analysis.cell_rain_response(spark, data_dir), expected)


def test_naive_forecast_skill(spark, tmp_path):
    series = {"a": {0: 0.5, 1: 0.1, 2: 0.9, 11: 0.2, 12: 0.5, 13: 0.1, 15: 0.7}}
    assert_rows_equal(
        analysis.naive_forecast_skill(spark, archive(tmp_path, series)),
        [("persistence", 0, 2, math.sqrt(0.125), 0.35), ("last_year", 0, 2, 0.0, 0.0)],
    )


def test_stress_shares(spark, tmp_path):
    values = [(0.5, 1.0), (0.3, 2.0), (0.51, 1.99), (NAN, None)]
    rows = [
        (str(n), month(0), 0.0, 0.0, *ndvi_msi) for n, ndvi_msi in enumerate(values)
    ]
    assert_rows_equal(
        analysis.stress_shares(
            spark, write_input_file(tmp_path, "cell_history", rows)
        ).drop("obs_date"),
        [
            ("ndvi", "green", 1, 0, 0.25),
            ("ndvi", "yellow", 1, 0, 0.25),
            ("ndvi", "red", 2, 1, 0.5),
            ("msi", "green", 0, 0, 0.0),
            ("msi", "yellow", 2, 0, 0.5),
            ("msi", "red", 2, 1, 0.5),
        ],
    )


def test_stress_spells(spark, tmp_path):
    series = {"a": {0: 0.3, 1: 0.1, 2: NAN, 3: 0.2, 5: 0.25}, "b": {5: 0.31}}
    data_dir = archive(tmp_path, series, precipitation={0: 2.0, 1: 3.0})
    assert_rows_equal(
        analysis.stress_spells(spark, data_dir),
        [
            ("a", month(0), month(1), 2, 0.1, 5.0, False),
            ("a", month(3), month(3), 1, 0.2, 0.0, False),
            ("a", month(5), month(5), 1, 0.25, 0.0, True),
        ],
    )


def test_stress_transitions(spark, tmp_path):
    series = {"a": {0: 0.5, 1: 0.4, 2: 0.3, 3: 0.6, 5: 0.6, 6: NAN}}
    assert_rows_equal(
        analysis.stress_transitions(spark, archive(tmp_path, series)),
        [
            (0, "yellow", "yellow", 1, 0.5),
            (0, "yellow", "red", 1, 0.5),
            (1, "red", "green", 1, 1.0),
        ],
    )


def test_coarse_grid_panel(spark, tmp_path):
    values = {
        "cell_0_0": 0.2,
        "cell_4_4": 0.4,
        "cell_1_1": NAN,
        "cell_5_4": NAN,
        "cell_01_1": 0.9,
    }
    data_dir = archive(
        tmp_path, {cell_id: {0: ndvi} for cell_id, ndvi in values.items()}
    )
    blocks = panel.coarse_grid_panel(spark, data_dir)
    expected = [(0, 0, 3, 0.3), (1, 0, 1, None)]
    assert_rows_equal(
        blocks.select("block_row", "block_col", "cells", "ndvi"), expected
    )


def test_stage_summary(spark, tmp_path):
    keys = [("a", month(0))] * 3 + [
        ("A", month(0)),
        (None, month(9)),
        *[("b", None)] * 2,
    ]
    write_input_file(tmp_path, "index_readings", keys)
    write_input_file(tmp_path, "cell_weather", [])
    assert_rows_equal(
        panel.stage_summary(spark, archive(tmp_path, {"a": {1: 0.5}})),
        [
            ("index_readings", 7, 3, month(0), month(9), 3, 1),
            ("cell_weather", 0, 0, None, None, 0, 0),
            ("cell_history", 1, 1, month(1), month(1), 0, 0),
        ],
    )


def test_forced_rerun(spark, tmp_path):
    early, late = date(2019, 12, 1), date(2020, 1, 1)
    write_input_file(
        tmp_path, "index_readings", [("a", day, 0.0, 0.0, 0.5) for day in (early, late)]
    )
    actions = ["built built", "reused reused", "reused built", "built built"]
    expected = [
        (run, stage, action, *((2, late) if run == 4 else (1, early)))
        for run, run_actions in enumerate(actions, start=1)
        for stage, action in zip(("merged", "features"), run_actions.split())
    ]
    assert_rows_equal(
        reruns.forced_rerun(spark, write_input_file(tmp_path, "cell_weather", [])),
        expected,
    )


def test_area_stress_ranking(spark, tmp_path):
    write_input_file(
        tmp_path,
        "study_areas",
        [area(3), area(2), area(1, west=1.0), area(4, west=2.0)],
    )
    rows = [
        make_pixel(1, 0.0045, 35.0, 65.0, lat=0.0035),
        make_pixel(1, 1.0045, 1.0, 9.0, lat=0.0035),
    ]
    data_dir = write_input_file(tmp_path, "band_pixels", rows)
    ranking = satellite.area_stress_ranking(spark, data_dir).drop(
        "obs_date", "area_name"
    )
    assert_rows_equal(
        ranking, [(1, 2, 1, 1, 1.0), (2, 3, 1, 1, 1.0), (3, 1, 1, 0, 0.0)]
    )


def test_scene_selection_and_pixel_statistics(spark, tmp_path):
    rows = [
        *[make_pixel(1, 0.0, 1.0, 3.0, 6.0, cloud=5.0, qa60=1024)] * 2,
        make_pixel(1, 0.005, -1.0, 4.0, 4.0, cloud=5.0, qa60=None),
        make_pixel(1, 0.006, 2.0, 2.0, None, cloud=5.0, qa60=512),
        make_pixel(2, 0.001, 1.0, 9.0, 9.0, cloud=20.0, qa60=2048),
    ]
    write_input_file(tmp_path, "study_areas", [area(area_id) for area_id in range(20)])
    data_dir = write_input_file(tmp_path, "band_pixels", rows)
    assert_rows_equal(
        satellite.scene_selection(spark, data_dir),
        [(area_id, 1, date(2021, 1, 5), 5.0, 2) for area_id in range(20)],
    )
    assert_rows_equal(
        satellite.cell_zonal_indices(spark, data_dir),
        [(area_id, "cell_0_0", JANUARY, 3, 0.25, 1.5) for area_id in range(20)],
    )
    assert_rows_equal(
        satellite.scene_quality(spark, data_dir).drop("south", "north"),
        [(1, 4, 3, 1, 1, 0.25, 0.0, 0.006), (2, 1, 1, 1, 0, 0.8, 0.001, 0.001)],
    )
    assert_rows_equal(
        satellite.cloud_limit_sweep(spark, data_dir, [5, 20, 30]).drop("obs_date"),
        [(5, 0, 0, 0.0), (20, 1, 2, 0.5), (30, 2, 3, 0.75)],
    )


def test_hourly_completeness_and_weather_source_comparison(spark, tmp_path):
    hour_0 = datetime(2021, 2, 1, 0)
    hour_1 = datetime(2021, 2, 1, 1)
    rows = [
        (1, hour_0, 280.15, 0.009),
        (2, hour_0, NAN, 0.001),
        *[(1, hour_1, 283.15, 0.002)] * 2,
    ]
    write_input_file(
        tmp_path, "weather_hourly", [(*row[:2], 1.0, 2.0, *row[2:]) for row in rows]
    )
    write_input_file(
        tmp_path, "index_readings", [(cell_id, None, 2.0, 1.0) for cell_id in "ab"]
    )
    body = """{"daily": {"time": ["2021-02-09"], "temperature_2m_max": [%d],
        "precipitation_sum": [4]}}"""
    payloads = [
        (n, "abc"[n], 2.0, 1.0, hour_0, 200, body % temp)
        for n, temp in enumerate([13, 9, 50])
    ]
    data_dir = write_input_file(tmp_path, "daily_payloads", payloads)

    months = weather.hourly_completeness(spark, data_dir).collect()
    assert len(months) == 48
    months_with_data = [row[2:] for row in months if row.landed_hours]
    assert_rows_equal(months_with_data, [(FEBRUARY, 672, 2, 1, 1, 1 / 672)])
    comparison = weather.weather_source_comparison(spark, data_dir)
    assert_rows_equal(comparison, [(FEBRUARY, 2, 1.0, 2.0, 1.0, 1.0)])


def test_weather_without_coordinates(spark, tmp_path):
    def make_row(row_id, **values):
        return row_id, row_id, [("time", datetime(2021, 3, 9))], list(values.items())

    rows = [make_row(1, t2m=283.15), make_row(2, t2m=293.15, latitude=1.0)]
    write_input_file(
        tmp_path, "weather_imports", [*rows, make_row(3, t2m=400.0, lat=1.0, lon=1.0)]
    )
    data_dir = write_input_file(
        tmp_path, "index_readings", [("a", None, 1.0, 2.0)] * 2 + [("b", None, 1.0)]
    )
    regional = weather.weather_without_coordinates(spark, data_dir)
    assert_rows_equal(regional, [("a", MARCH, 1.0, 2.0, 15.0, 0.0, None, None)])
