"""Tests that tasks holding pixels in memory get bounded partitions, even for a skewed scene or tile."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, write_input_file
from verdigrid.operators import skew
from verdigrid.plans import satellite

SCENE = {
    "scene_id": 1,
    "sensed_at": datetime(2021, 5, 1),
    "cloud_pct": 1.0,
    "lat": 10.01,
}
PIXELS = [SCENE | {"lon": 0.01 + n / 1e6} for n in range(1000)] * 2


@pytest.fixture
def task_sizes(monkeypatch):
    """Lower the skew thresholds to target 100 rows per task, and record each partition's row count."""
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 10)
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    partition_sizes = []
    original_deal = skew.AdaptivePartitioner.deal

    def record_partition_sizes(*args):
        partitioned_df = original_deal(*args)
        partition_ids = partitioned_df.select(
            F.spark_partition_id().alias("task")
        ).toPandas()
        partition_sizes.extend(partition_ids.value_counts())
        return partitioned_df

    monkeypatch.setattr(skew.AdaptivePartitioner, "deal", record_partition_sizes)
    return partition_sizes


def test_scene_quality_splits_skewed_scene_across_partitions(
    spark, tmp_path, task_sizes
):
    quality_df = satellite.scene_quality(
        spark, write_input_file(tmp_path, "band_pixels", PIXELS)
    )
    assert_rows_equal(
        quality_df.select("scene_id", "landed_rows", "pixels"), [(1, 2000, 1000)]
    )
    assert len(task_sizes) == 20 and max(task_sizes) < 250


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_scene_selection_splits_skewed_tile_across_partitions(
    spark, tmp_path, monkeypatch, task_sizes, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    area = 7, None, 0.0, 1.0, 10.0, 11.0, 1.0, date(2021, 1, 1), date(2022, 1, 1), None
    write_input_file(tmp_path, "study_areas", [area])
    scenes_df = satellite.scene_selection(
        spark, write_input_file(tmp_path, "band_pixels", PIXELS)
    )
    assert_rows_equal(scenes_df, [(7, 1, date(2021, 5, 1), 1.0, 1000)])
    assert len(task_sizes) == 20 and max(task_sizes) < 250
