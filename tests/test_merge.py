import random
from datetime import date, datetime

import numpy as np
import pytest

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    write_input_file,
    table_to_rows,
    run_sql,
    create_df,
)
from verdigrid.operators.merge import build_merged_panel
from verdigrid.plans import panel
from verdigrid.plans.maintenance import panel_upsert
from verdigrid.sql_twins import load_sql_query


@pytest.fixture
def hot_delivery(tmp_path):
    """Write two tables with a third of their rows on one join key, plus null keys, missing values and outliers."""
    rng = random.Random(5)

    def make_row(num_measures):
        key = rng.choice([*"abcdefgh", None]), date(
            2020, rng.randint(1, 6), rng.choice([1, 16])
        )
        key = rng.choice([("a", date(2020, 1, 1)), key, key])
        coordinates = [rng.choice([None, rng.random()]) for _ in range(2)]
        values = [
            rng.choice([None, NAN, *(rng.gauss(0, 4),) * 4])
            for _ in range(num_measures)
        ]
        return *key, *coordinates, *values

    write_input_file(
        tmp_path,
        "index_readings",
        [make_row(2) for _ in range(150)] + [("a", None, 0.0, 0.0, 0.5)],
    )
    return write_input_file(tmp_path, "cell_weather", [make_row(4) for _ in range(150)])


@pytest.mark.parametrize(
    "name",
    ["merge_stage", "cleaning_audit", "cleaned_values", "outer_merge", "cell_registry"],
)
def test_panel_jobs_match_sql_with_skewed_join_keys(
    spark, hot_delivery, as_if_huge, name
):
    assert_matches_sql(
        getattr(panel, name)(spark, hot_delivery), load_sql_query(name), hot_delivery
    )


def test_approx_outlier_bounds_stay_within_rank_error(spark, hot_delivery):
    clipped_pairs = run_sql(load_sql_query("clipped_pairs"), hot_delivery)
    estimates = table_to_rows(panel.approx_outlier_bounds(spark, hot_delivery))
    assert len(estimates) == 4
    for variable, non_null_count, *bounds in estimates:
        values = clipped_pairs[variable].drop_null().to_numpy()
        assert non_null_count == len(values)
        for probability, bound in zip((0.01, 0.99), bounds):
            assert np.sum(values < bound) <= (probability + 0.001) * non_null_count + 1
            assert (
                np.sum(values > bound) <= (1 - probability + 0.001) * non_null_count + 1
            )


def test_panel_jobs_handle_empty_weather_table(spark, tmp_path):
    write_input_file(tmp_path, "cell_weather", [])
    data_dir = write_input_file(
        tmp_path, "index_readings", [("a", date(2020, 1, 9), 1.0, None, 4.0, None)]
    )
    assert_rows_equal(
        panel.merge_stage(spark, data_dir),
        [("a", date(2020, 1, 1), 1.0, None, 1.0, None, None, 0.0, 0.0)],
    )
    assert_matches_sql(
        panel.cleaning_audit(spark, data_dir),
        load_sql_query("cleaning_audit"),
        data_dir,
    )
    assert ("precipitation", 0, None, None) in table_to_rows(
        panel.approx_outlier_bounds(spark, data_dir)
    )


def test_merge_handles_optional_columns_and_mixed_date_types(spark):
    indices_df = create_df(
        spark,
        "cell_id string, obs_date string, lon double, lat double, ndvi double",
        [("a", "2020-01-01", None, 2.0, 0.5)],
    )
    weather_df = create_df(
        spark,
        "cell_id string, obs_date timestamp_ntz, lon double, lat double, soil double",
        [("a", datetime(2020, 1, 1), 1.0, 1.0, 0.25)],
    )
    merged_df = build_merged_panel(indices_df, weather_df, ["ndvi", "msi", "soil"])
    assert_rows_equal(merged_df, [("a", date(2020, 1, 1), 1.0, 2.0, 0.5, 0.25)])


def test_upsert_is_idempotent(spark, tiny_data, tmp_path):
    first_df, second_df = (
        panel_upsert(spark, tiny_data, str(tmp_path)) for _ in range(2)
    )
    assert_rows_equal(first_df.drop("origin"), second_df.drop("origin"))
    assert second_df.filter("origin = 'inserted'").isEmpty()
