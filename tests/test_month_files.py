"""Tests for ingesting NetCDF weather files. All files, including the corrupt ones, are synthetic."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from tests.netcdf_writer import build_month_file, build_netcdf
from tests.support import assert_rows_equal, write_input_file
from verdigrid.plans.weather import weather_stage_files

AXES = ("valid_time", "latitude", "longitude")
VARIABLES = {
    "valid_time": (
        AXES[:1],
        np.int32([22, 23, 24]),
        {"units": "hours since 2021-01-31 00:00:0.0"},
    ),
    "latitude": (AXES[1:2], np.float32([10.5]), {}),
    "longitude": (AXES[2:], np.float64([0.25, 0.5]), {}),
    "t2m": (
        AXES,
        np.int16([[[2, -99]], [[6, -99]], [[-99, 10]]]),
        {"scale_factor": 0.5, "add_offset": 273.15, "_FillValue": np.int16(-99)},
    ),
    "tp": (AXES[::-1], np.float32([[[0.5, 0.25, np.nan]], [[np.nan, np.nan, 1]]]), {}),
}
# Classic NetCDF requires the unlimited dimension to come first.
TIME_FIRST_VARIABLES = VARIABLES | {"tp": (AXES, VARIABLES["tp"][1].T, {})}
EXPECTED_MONTHS = [
    (date(2021, 1, 1), 10.5, 0.25, 2.0, 750.0, None, None),
    (date(2021, 1, 1), 10.5, 0.5, None, 0.0, None, None),
    (date(2021, 2, 1), 10.5, 0.25, None, 0.0, None, None),
    (date(2021, 2, 1), 10.5, 0.5, 5.0, 1000.0, None, None),
]


def build_netcdf_without(*excluded_names):
    return build_netcdf(
        {
            name: variable
            for name, variable in VARIABLES.items()
            if name not in excluded_names
        }
    )


def test_cells_use_nearest_point_from_latest_valid_file(spark, tmp_path):
    write_input_file(
        tmp_path,
        "index_readings",
        [("west", None, 0.0, 10.0), ("east", None, 9.0, 10.0)],
    )
    files = [
        (2, "x.nc", build_netcdf(VARIABLES)),
        (1, "x.nc", build_netcdf_without("tp")),
        (3, "x.nc", b""),
    ]
    stage_df = weather_stage_files(
        spark, write_input_file(tmp_path, "weather_files", files)
    )
    expected = [
        ({0.25: "west", 0.5: "east"}[lon], obs_date, *values)
        for obs_date, _, lon, *values in EXPECTED_MONTHS
    ]
    assert_rows_equal(stage_df.drop("lon", "lat"), expected)


def test_later_file_overrides_only_hours_and_variables_it_contains(spark, tmp_path):
    contents = [
        build_month_file("2021-02-01", t2m=[290.15] * 4, tp=[0.002] * 4),
        build_month_file("2021-01-31 23:00", t2m=[270.15] * 2, tp=[0.001, np.nan]),
        build_month_file("2021-03-01", tp=[0.003, 0.004]),
        build_month_file("2021-03-01", t2m=[280.15, 282.15]),
        build_month_file("2021-04-01", t2m=[283.15]),
    ]
    write_input_file(tmp_path, "index_readings", [("a", None, 0.0, 0.0)])
    data_dir = write_input_file(
        tmp_path, "weather_files", [(n, "x.nc", c) for n, c in enumerate(contents)]
    )
    stage_df = weather_stage_files(spark, data_dir)
    assert_rows_equal(
        stage_df.selectExpr("month(obs_date)", "temperature_2m", "precipitation"),
        [(1, -3.0, 1.0), (2, (3 * 17.0 - 3) / 4, 8.0), (3, 8.0, 7.0), (4, 10.0, None)],
    )
