"""Streaming results are independent of arrival order, batch boundaries, restarts and replays."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, write_input_file, month, create_df
from verdigrid.sources import store
from verdigrid.streaming import matching, monitoring, summaries

INPUTS = {
    summaries.stream_pixel_composite: ["band_pixels"],
    summaries.stream_weather_monthly: ["weather_hourly"],
    summaries.stream_payload_upsert: ["daily_payloads"],
    matching.stream_merge: ["index_readings", "cell_weather"],
    monitoring.stream_stress_alerts: ["cell_history"],
    monitoring.stream_forecast_errors: ["forecast_log"],
}


def delete_commit(out_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed."""
    commit_files = list(out_dir.glob(f"*/progress/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_recomputes_only_locations_in_latest_batch(spark, tmp_path):
    schema = "obs_date date, lon double, lat double, batch int"
    table = store.StoredTable(spark, str(tmp_path), ["obs_date"])
    first_batch = [
        (month(0), 1.0, 1.0, 1),
        (month(0), 2.0, 1.0, 1),
        (month(1), 1.0, 1.0, 1),
    ]
    second_batch = [(month(0), 1.0, 1.0, 2)]
    for rows in (first_batch, second_batch):
        table.append(create_df(spark, schema, rows))
    assert_rows_equal(
        summaries.get_affected_rows(table), [first_batch[0], *second_batch]
    )


@pytest.mark.parametrize("pixels_per_place, folders", [(1, 1), (20, 8)])
def test_region_partition_size_adapts_to_pixel_density(
    spark, tmp_path, monkeypatch, pixels_per_place, folders
):
    monkeypatch.setattr(summaries, "_ROWS_PER_PARTITION", 10)
    scene = {
        "scene_id": 1,
        "sensed_at": datetime(2021, 5, 1),
        "cloud_pct": 1.0,
        "lat": 1.0,
    }
    rows = [
        scene | {"lon": lon + n / 1e4}
        for lon in range(8)
        for n in range(pixels_per_place)
    ]
    data_dir = write_input_file(tmp_path / "inbox", "band_pixels", rows)
    assert summaries.stream_pixel_composite(
        spark, data_dir, f"{tmp_path}/out"
    ).count() == len(rows)
    assert len(list(tmp_path.glob("out/pixel_composite/*/*/region=*"))) == folders


@pytest.mark.parametrize("job", INPUTS, ids=lambda job: job.__name__)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    for name in INPUTS[job]:
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0
