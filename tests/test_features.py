import random

import numpy as np
import pandas as pd
import pytest

from tests.support import NAN, assert_matches_sql, write_input_file, month, create_df
from verdigrid.errors import ConfigError
from verdigrid.operators.features import FeatureSettings, get_feature_columns
from verdigrid.operators.samples import DateSplit
from verdigrid.plans import analysis, features
from verdigrid.plans.maintenance import feature_refresh
from verdigrid.plans.stages import FEATURES, REGION_COLUMN, StageStore
from verdigrid.sql_twins import load_sql_query


@pytest.fixture
def odd_history(tmp_path):
    """Write edge-case cell histories: gaps, missing values, and constant, all-null and single-row series."""
    rng = random.Random(6)

    def random_value():
        return rng.choice([None, NAN, 0.0, 0.3, 0.5, *(rng.random() for _ in range(9))])

    rows = [
        (cell_id, month(n), 0.0, 0.0, *(random_value() for _ in range(5)))
        for cell_id in ("a", "A", "a ")
        for n in range(50)
        if rng.random() < 0.85
    ]
    rows += [
        ("constant", month(n), 0.0, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1) for n in range(30)
    ]
    rows += [("blank", month(n), 0.0, 0.0) for n in range(3)]
    rows += [("single", month(49), 0.0, 0.0, 0.2, -1e-8, 5.0, 5.0, 5.0)]
    rng.shuffle(rows)
    return write_input_file(tmp_path, "cell_history", rows)


def test_feature_stage_matches_sql_on_edge_cases(spark, odd_history):
    features_df = features.feature_stage(spark, odd_history)
    assert (len(features_df.columns), len(get_feature_columns(features_df))) == (53, 46)
    assert_matches_sql(features_df, load_sql_query("feature_stage"), odd_history)
    assert (
        features_df.where(
            "cell_id = 'constant' AND precipitation_normalized = 0"
        ).count()
        == 30
    )


def test_feature_completeness_matches_sql_on_edge_cases(spark, odd_history):
    completeness_df = features.feature_completeness(spark, odd_history)
    assert_matches_sql(
        completeness_df, load_sql_query("feature_completeness"), odd_history
    )


def test_features_with_custom_settings_match_pandas(spark, odd_history):
    settings = FeatureSettings(lags=[4], windows=[1, 5], normalize=False, target="msi")
    features_pdf = features.feature_stage(
        spark, odd_history, settings=settings
    ).toPandas()
    cell_pdf = features_pdf[features_pdf.cell_id == "a"].sort_values("obs_date")
    expected = [
        cell_pdf.msi.shift(4),
        cell_pdf.msi,
        cell_pdf.msi.rolling(5, 1).mean(),
        cell_pdf.msi.shift(-1),
    ]
    actual = cell_pdf[["msi_lag_4", "msi_rolling_1", "msi_rolling_5", "msi_next"]]
    np.testing.assert_allclose(actual, pd.concat(expected, axis=1), atol=1e-12)
    assert not {"ndvi_next", "precipitation_normalized"} & set(features_pdf.columns)


@pytest.mark.parametrize(
    "settings", [{"lags": [0]}, {"windows": ["3"]}, {"target": "lat"}]
)
def test_invalid_settings_raise_config_error(settings):
    with pytest.raises(ConfigError):
        FeatureSettings(**settings)


@pytest.mark.parametrize(
    "name",
    [
        "series_gaps",
        "gap_filled_series",
        "ndvi_anomalies",
        "cell_trends",
        "lag_correlations",
        "cell_rain_response",
        "naive_forecast_skill",
        "stress_shares",
        "stress_spells",
        "stress_transitions",
    ],
)
def test_analysis_jobs_match_sql_on_edge_cases(spark, odd_history, name):
    assert_matches_sql(
        getattr(analysis, name)(spark, odd_history), load_sql_query(name), odd_history
    )


def test_refresh_is_idempotent_and_matches_full_build(spark, odd_history):
    for _ in range(2):
        feature_refresh(spark, odd_history, odd_history)
        stored_df = (
            StageStore(spark, odd_history).table(FEATURES).read().drop(REGION_COLUMN)
        )
        assert_matches_sql(stored_df, load_sql_query("feature_stage"), odd_history)


def test_refresh_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    rows = [("cell_0_0", month(0)), ("cell_0_0", month(1)), ("cell_900_0", month(0))]
    data_dir = write_input_file(tmp_path, "cell_history", rows)
    feature_refresh(spark, data_dir, data_dir)
    partitions = StageStore(spark, data_dir).table(FEATURES).manifest().partitions
    assert partitions == {"region=0_0": [2], "region=4_0": [1]}


@pytest.mark.parametrize(
    "dates, train_end, validation_end",
    [(0, None, None), (1, None, None), (2, None, month(0)), (15, month(8), month(11))],
)
def test_date_split_holds_out_latest_20_percent_each_for_validation_and_test(
    spark, dates, train_end, validation_end
):
    samples_df = create_df(
        spark, "obs_date date", [(month(n),) for n in range(dates)] * 2
    )
    assert DateSplit.of(samples_df) == DateSplit(train_end, validation_end)


def test_sequence_windows_logs_when_series_are_too_short(spark, tmp_path, caplog):
    rows = [("a", month(n), *[float(n)] * 7) for n in range(18)]
    assert features.sequence_windows(
        spark, write_input_file(tmp_path, "cell_history", rows)
    ).isEmpty()
    assert "No sequence can be made" in caplog.text
