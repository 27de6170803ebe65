"""Tests for daily weather API payloads. All responses, including the malformed ones, are synthetic."""

import json
from datetime import date

from tests.support import assert_rows_equal, write_input_file
from verdigrid.plans import weather

TIME_FIELD = '"time": ["2021-01-01"]'
VALID_BODY = f'{{"daily": {{{TIME_FIELD}}}}}'

BODIES = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n",
        f'{{"daily": {{{TIME_FIELD}, "precipitation_sum": null, "other": "text"}}}}',
        f'{{"daily": {{{TIME_FIELD}, "precipitation_sum": [null], "temperature_2m_max": [1e2]}}}}',
        f'{{"daily": {{{TIME_FIELD}, "Precipitation_Sum": "ignored"}}}}',
        f'{{"note": 1, "note": 2, "daily": {{{TIME_FIELD}}}}}',
    ],
    "bad_json": [
        None,
        "",
        "null",
        "7",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        VALID_BODY[:-1],
        f"{VALID_BODY} trailing",
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}]",
        f"{VALID_BODY}}}",
        VALID_BODY.replace('"', "'"),
        f'{{"daily": {{{TIME_FIELD},}}}}',
        f'{{"daily": {{{TIME_FIELD}, "precipitation_sum": [NaN]}}}}',
        f'{{"daily": {{{TIME_FIELD}, "precipitation_sum": [01]}}}}',
    ],
    "no_daily": [
        "{}",
        '{"daily": null}',
        '{"daily": []}',
        '{"daily": "{}"}',
        VALID_BODY.title(),
    ],
    "bad_time": [
        f'{{"daily": {{"time": {time}}}}}'
        for time in (
            "null",
            '"2021-01-01"',
            "[null]",
            "[20210101]",
            '["2021-02-30"]',
            '["2021-1-1"]',
            '["2021-01-01T00:00"]',
            '["2021-01-01\\n"]',
            '[["2021-01-01"]]',
        )
    ],
    "bad_series": [
        f'{{"daily": {{{TIME_FIELD}, "precipitation_sum": {series}}}}}'
        for series in (
            "[]",
            "[1, 2]",
            '["1"]',
            '["x"]',
            "[true]",
            "[[1]]",
            "1",
            '"[1]"',
            "{}",
        )
    ],
    "empty": [
        '{"daily": {"time": []}}',
        '{"daily": {"time": [], "precipitation_sum": []}}',
    ],
}


def make_response(payload_id, body, http_status=200):
    return payload_id, "a", float(payload_id), 0.0, None, http_status, body


def make_daily_body(days, **series):
    return json.dumps(
        {"daily": {"time": [f"2021-01-{day:02}" for day in days], **series}}
    )


def test_latest_record_per_day_is_kept_even_if_null(spark, tmp_path):
    responses = [
        make_response(
            1, make_daily_body([1, 2, 3, 4, 6], precipitation_sum=[0, 0.5, 9, 0, 0])
        ),
        make_response(
            2,
            make_daily_body(
                [3, 3, 4],
                precipitation_sum=[7, 0.25, None],
                temperature_2m_max=[1, 2, 4],
            ),
        ),
        make_response(3, make_daily_body([1], precipitation_sum=[50]), http_status=503),
    ]
    data_dir = write_input_file(tmp_path, "daily_payloads", responses)
    assert_rows_equal(
        weather.weather_stage_daily(spark, data_dir),
        [("a", date(2021, 1, 1), 2.0, 0.0, 3.0, 0.75, 0.0)],
    )
    assert_rows_equal(
        weather.dry_spells(spark, data_dir),
        [
            ("a", date(2021, 1, 1), date(2021, 1, 3), 3, 2.0),
            ("a", date(2021, 1, 6), date(2021, 1, 6), 1, None),
        ],
    )
