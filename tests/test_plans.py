"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from verdigrid.jobs import get_all_jobs


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a function that captures a DataFrame's physical plan, preceded by those of its checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("feature_matrix", 1),
        ("series_gaps", 1),
        ("gap_filled_series", 1),
        ("cell_rain_response", 1),
        ("point_months", 2),
        ("scene_quality", 2),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs(
    spark, tiny_data, plan_of, name, shuffles
):
    plan = plan_of(get_all_jobs()[name](spark, tiny_data))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "nearest_weather_point",
        "weather_stage_files",
        "area_stress_ranking",
        "outer_merge",
        "scene_selection",
    ],
)
def test_large_inputs_use_sort_merge_joins(spark, tiny_data, plan_of, as_if_huge, name):
    plan = plan_of(get_all_jobs()[name](spark, tiny_data))
    assert "SortMergeJoin" in plan
    assert not re.search("Cartesian|NestedLoop", plan)


def test_daily_aggregation_avoids_sort_aggregate(spark, tiny_data, plan_of):
    assert "SortAggregate" not in plan_of(
        get_all_jobs()["dry_spells"](spark, tiny_data)
    )
