"""Tests for space-efficient monthly aggregation of daily API responses. All responses are synthetic."""

import json
from datetime import timedelta
from pathlib import Path

from tests.support import assert_rows_equal, month, create_df
from verdigrid.operators import weather

DAILY_SCHEMA = """payload_id bigint, cell_id string, obs_date date, lon double, lat double,
    temperature_2m double, precipitation double, shortwave_radiation double"""


def test_only_partially_revised_months_are_deduplicated_by_day(spark, monkeypatch):
    def make_daily_rows(payload_id, cell_id, *day_offsets):
        values = 1.0, 2.0, float(payload_id), float(payload_id), None
        return [
            (payload_id, cell_id, month(0) + timedelta(offset), *values)
            for offset in day_offsets
        ]

    rows = make_daily_rows(1, "a", 0, 1, 31, 32) + make_daily_rows(2, "a", 32, 33)
    rows += (
        make_daily_rows(3, "b", 0, 1)
        + make_daily_rows(4, "b", 0, 1, 2)
        + make_daily_rows(5, "b", 3)
    )
    rows += make_daily_rows(6, None, 0) * 2
    input_row_counts = []
    original_latest_days = weather.latest_days

    def spy_latest_days(daily_df, *args):
        input_row_counts.append(daily_df.count())
        return original_latest_days(daily_df, *args)

    monkeypatch.setattr(weather, "latest_days", spy_latest_days)
    expected = [
        ("a", month(0), 1.0, 2.0, 1.0, 2.0, 0.0),
        ("a", month(1), 1.0, 2.0, 5 / 3, 5.0, 0.0),
        ("b", month(0), 1.0, 2.0, 17 / 4, 17.0, 0.0),
        (None, month(0), 1.0, 2.0, 6.0, 6.0, 0.0),
    ]
    assert_rows_equal(
        weather.aggregate_daily_weather(create_df(spark, DAILY_SCHEMA, rows)), expected
    )
    assert input_row_counts == [6]
