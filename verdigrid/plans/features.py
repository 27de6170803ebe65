"""Jobs that derive model inputs from the monthly archive."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.variables import VARIABLES
from verdigrid.operators.features import (
    SHORT_HISTORY_SETTINGS,
    FeatureSettings,
    engineer_features,
    get_feature_columns,
)
from verdigrid.operators.samples import (
    SEQUENCE_LENGTH,
    DateSplit,
    SplitFractions,
    build_complete_samples,
    count_missing_inputs,
    warn_if_no_sequences,
    build_sample_sequences,
)
from verdigrid.plans.stages import FEATURES, StageStore
from verdigrid.sources.tables import read_table
from verdigrid.workspace import materialize

__all__ = [
    "feature_stage",
    "msi_features_without_weather",
    "feature_matrix",
    "feature_completeness",
    "date_split",
    "sequence_windows",
]

log = logging.getLogger(__name__)


def feature_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Step 4: store lags, rolling means, calendar fields, interactions, z-scores and the target."""
    stages = StageStore(spark, out_dir, force)
    return ensure_features(
        stages, lambda: read_table(spark, data_dir, "cell_history"), settings
    )


def msi_features_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build MSI forecasting features from satellite indices only, with short lags and windows."""
    panel = read_table(spark, data_dir, "cell_history").drop(*VARIABLES)
    return engineer_features(panel, replace(SHORT_HISTORY_SETTINGS, target="msi"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete feature rows to ordered feature vectors and labels for the models."""
    return build_complete_samples(build_archive_features(spark, data_dir))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows lost to missing values in each feature, to assess the cost of long lags."""
    return count_missing_inputs(build_archive_features(spark, data_dir))


def date_split(
    spark: SparkSession, data_dir: str, fractions: SplitFractions = SplitFractions()
) -> DataFrame:
    """Return each month's train, validation or test assignment, sample count and mean label."""
    monthly_stats = materialize(
        feature_matrix(spark, data_dir)
        .groupBy("obs_date")
        .agg(F.count("*").alias("samples"), F.avg("label").alias("mean_label"))
    )
    dataset = DateSplit.of(monthly_stats, fractions).dataset()
    return monthly_stats.select(
        "obs_date", dataset.alias("dataset"), "samples", "mean_label"
    )


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build labelled windows of consecutive samples for the sequence models."""
    samples = materialize(feature_matrix(spark, data_dir))
    return warn_if_no_sequences(build_sample_sequences(samples, length), length)


def build_archive_features(
    spark: SparkSession, data_dir: str, target: str = "ndvi"
) -> DataFrame:
    """Build the default features from the monthly archive without storing them."""
    history = read_table(spark, data_dir, "cell_history")
    return engineer_features(history, FeatureSettings(target=target))


def ensure_features(
    stages: StageStore,
    load_panel: Callable[[], DataFrame],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the stored feature stage, building it from ``load_panel()`` if needed."""
    is_first_use = FEATURES not in stages.actions
    features = stages.ensure(
        FEATURES, lambda: engineer_features(load_panel(), settings)
    )
    if is_first_use:
        column_counts = len(features.columns), len(get_feature_columns(features))
        log.info(
            "The feature table has %d columns, of which %d are features.",
            *column_counts,
        )
    return features
