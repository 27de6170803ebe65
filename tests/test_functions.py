from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, assert_rows_equal, table_to_rows, create_df
from verdigrid.functions import dates, geometry, nulls, stress
from verdigrid.functions.variables import VARIABLES, resolve_variables


def test_clip_preserves_nulls(spark):
    df = create_df(spark, "x double", [(-2.0,), (0.5,), (7.0,), (None,), (NAN,)])
    clipped_df = df.select(nulls.clip(nulls.nan_to_null("x"), -1.0, 1.0))
    assert table_to_rows(clipped_df) == [(-1.0,), (0.5,), (1.0,), (None,), (None,)]


@pytest.mark.parametrize(
    "index, expected",
    [
        (
            "ndvi",
            {0.51: "green", 0.5: "yellow", 0.31: "yellow", 0.3: "red", None: "red"},
        ),
        (
            "msi",
            {0.99: "green", 1.0: "yellow", 1.99: "yellow", 2.0: "red", None: "red"},
        ),
        ("precipitation", {3.0: "blue", None: "blue"}),
    ],
)
def test_stress_color_at_thresholds(spark, index, expected):
    df = create_df(spark, "x double", [(value,) for value in expected])
    assert_rows_equal(
        df.select("x", stress.stress_color(F.col("x"), index)), expected.items()
    )


def test_marker_label_rounding_matches_python_float_formatting(spark):
    values = [n / 10_000 for n in range(-12_000, 12_000)] + [
        0.0625,
        0.1875,
        -0.0,
        -1e-9,
        1234.5,
    ]
    labels_df = create_df(spark, "x double", [(x,) for x in [*values, None]]).select(
        stress.marker_label(F.col("x"), "ndvi")
    )
    assert table_to_rows(labels_df) == [(f"NDVI: {x:.3f}",) for x in [*values, NAN]]


def test_month_starts_skips_partial_first_month(spark):
    periods = [
        (date(2021, 1, 15), date(2021, 3, 1)),
        (date(2021, 1, 1), date(2021, 1, 1)),
        (date(2021, 1, 2), date(2021, 1, 31)),
        (date(2022, 1, 1), date(2021, 1, 1)),
    ]
    months_df = create_df(spark, "a date, b date", periods).select(
        dates.month_starts(F.col("a"), F.col("b"))
    )
    assert table_to_rows(months_df) == [
        ([date(2021, 2, 1), date(2021, 3, 1)],),
        ([date(2021, 1, 1)],),
        (None,),
        (None,),
    ]


def test_in_months_includes_last_second_of_month(spark):
    timestamps = [
        datetime(2021, 1, 1),
        datetime(2021, 2, 9),
        datetime(2021, 3, 31, 23, 59, 59),
    ]
    df = create_df(
        spark, "t timestamp_ntz", [(t,) for t in [*timestamps, datetime(2021, 4, 1)]]
    )
    filtered_df = df.filter(
        dates.in_months(F.col("t"), [date(2021, 1, 1), date(2021, 3, 1)])
    )
    assert table_to_rows(filtered_df) == [(timestamps[0],), (timestamps[2],)]


def test_parse_cell_id_accepts_only_canonical_ids(spark):
    invalid_ids = [
        "cell_01_2",
        "Cell_1_2",
        "cell_1_2\n",
        "cell_1",
        "cell_1234567890_1",
        "cell_١_2",
        None,
    ]
    ids_df = create_df(
        spark,
        "id string",
        [(cell_id,) for cell_id in ["cell_0_999999999", *invalid_ids]],
    )
    positions = table_to_rows(ids_df.select(*geometry.parse_cell_id("id")))
    assert positions == [(0, 999_999_999)] + [(None, None)] * len(invalid_ids)


def test_unknown_variables_are_ignored():
    assert resolve_variables(["wind", "precipitation"]) == ["precipitation"]
    assert resolve_variables(["wind"]) == list(VARIABLES)
