"""Build training samples, sequences and chronological splits from the feature table."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.errors import ConfigError
from verdigrid.operators.features import get_feature_columns
from verdigrid.operators.grid import get_cell_keys
from verdigrid.operators.months import collect_distinct_dates

log = logging.getLogger(__name__)

SEQUENCE_LENGTH = 6


def build_complete_samples(
    features: DataFrame,
    target: str = "ndvi",
    feature_columns: Sequence[str] | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop rows missing a feature or the target, and build the ``features`` array and ``label``."""
    feature_columns = feature_columns or get_feature_columns(
        features.drop(*passthrough_columns)
    )
    label = f"{target}_next"
    return features.dropna(subset=[label, *feature_columns]).selectExpr(
        *get_cell_keys(features),
        "obs_date",
        f"cast(array({', '.join(feature_columns)}) AS array<double>) AS features",
        f"{label} AS label",
        *passthrough_columns,
    )


def count_missing_inputs(features: DataFrame, target: str = "ndvi") -> DataFrame:
    """Count the nulls in each feature column and the target.

    ``sole_cause`` counts rows where only that column is null: the samples gained by dropping it.
    """
    columns = [*get_feature_columns(features), f"{target}_next"]
    null_count = " + ".join(f"int({name} IS NULL)" for name in columns)
    null_flags = (
        f"struct('{name}' AS column_name, {name} IS NULL AS is_missing)"
        for name in columns
    )
    return (
        features.selectExpr("*", f"{null_count} AS gaps")
        .selectExpr("gaps", f"inline(array({', '.join(null_flags)}))")
        .groupBy("column_name")
        .agg(
            F.expr("count_if(is_missing) AS missing"),
            F.expr("count_if(is_missing) / count(*) AS missing_share"),
            F.expr("count_if(is_missing AND gaps = 1) AS sole_cause"),
        )
    )


def build_sample_sequences(
    samples: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build a sliding window of each cell's features as ``feature_steps``, oldest first.

    Each sequence ends at its own sample. Samples with too few predecessors produce no sequence.
    """
    keys = get_cell_keys(samples)
    cell_window = Window.partitionBy(*keys).orderBy("obs_date")
    lagged_features = [
        F.lag("features", offset).over(cell_window)
        for offset in range(length - 1, 0, -1)
    ]
    sequences = samples.select(
        *keys,
        "obs_date",
        F.lag("obs_date", length - 1).over(cell_window).alias("first_date"),
        F.array(*lagged_features, "features").alias("feature_steps"),
        "label",
    )
    return sequences.filter("first_date IS NOT NULL")


def warn_if_no_sequences(sequences: DataFrame, length: int) -> DataFrame:
    """Log a warning if ``sequences`` is empty, and return it unchanged."""
    if sequences.isEmpty():
        log.warning("No sequence can be made: no cell has %d complete samples.", length)
    return sequences


@dataclass(frozen=True)
class SplitFractions:
    """Holdout fractions: ``test`` of all dates, and ``validation`` of the remaining dates."""

    test: float = 0.2
    validation: float = 0.2

    def __post_init__(self) -> None:
        if not (0 <= self.test < 1 and 0 <= self.validation < 1):
            raise ConfigError("The test and validation shares must lie in [0, 1).")


@dataclass(frozen=True)
class DateSplit:
    """Training and validation cutoff dates, so that models are evaluated only on later months."""

    train_end: date | None
    validation_end: date | None

    @classmethod
    def of(
        cls, samples: DataFrame, fractions: SplitFractions = SplitFractions()
    ) -> DateSplit:
        dates = collect_distinct_dates(samples)
        non_test_dates = _drop_last_fraction(dates, fractions.test)
        train_dates = _drop_last_fraction(non_test_dates, fractions.validation)
        return cls(max(train_dates, default=None), max(non_test_dates, default=None))

    @property
    def has_train(self) -> bool:
        return self.train_end is not None

    @property
    def has_validation(self) -> bool:
        return self.validation_end != self.train_end

    def dataset(self) -> Column:
        obs_date = F.col("obs_date")
        return (
            F.when(obs_date <= F.lit(self.train_end), "train")
            .when(obs_date <= F.lit(self.validation_end), "validation")
            .otherwise("test")
        )


def _drop_last_fraction(dates: list[date], fraction: float) -> list[date]:
    """Drop the last ``fraction`` of ``dates``, rounding the number dropped up.

    ``Fraction`` avoids floating-point error, so 0.2 of 15 is exactly 3.
    """
    return dates[: len(dates) - math.ceil(len(dates) * Fraction(str(fraction)))]
