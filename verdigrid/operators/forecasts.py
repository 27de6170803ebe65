"""Forecast evaluation. The data may be skewed toward one model, so rows are never collected by model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.accuracy import mae, r2, rmse
from verdigrid.functions.stress import COLORS, stress_color

_TIE_TOLERANCE = 1e-9


def get_scored_pairs(forecasts_df: DataFrame) -> DataFrame:
    """Return the deduplicated forecasts that have both an actual and a predicted value."""
    return forecasts_df.dropna(subset=["actual", "predicted"]).distinct()


def compute_accuracy_metrics(
    pairs_df: DataFrame, keys: Sequence[str] = ("model_name", "dataset")
) -> DataFrame:
    """Compute the pair count, RMSE, MAE and R2 for each group."""
    error = F.col("actual") - F.col("predicted")
    return pairs_df.groupBy(*keys).agg(
        F.count(error).alias("pairs"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(F.when(error.isNotNull(), F.col("actual")), error).alias("r2"),
    )


def compare_models(
    pairs_df: DataFrame, first_model: str, second_model: str
) -> DataFrame:
    """Compare two models' RMSE per cell over the months both predicted. The lower RMSE wins.

    Duplicate pairs do not affect the result.
    """
    error = F.col("actual") - F.col("predicted")
    model = F.col("model_name")
    paired_errors_df = (
        pairs_df.filter(model.isin(first_model, second_model))
        .groupBy("cell_id", "obs_date")
        .agg(
            F.max(F.when(model == first_model, error)).alias("first"),
            F.max(F.when(model == second_model, error)).alias("second"),
        )
        .dropna()
    )
    first_rmse = rmse(F.col("first"))
    second_rmse = rmse(F.col("second"))
    winner = (
        F.when(F.abs(first_rmse - second_rmse) < _TIE_TOLERANCE, "tie")
        .when(first_rmse < second_rmse, first_model)
        .otherwise(second_model)
    )
    return paired_errors_df.groupBy("cell_id").agg(
        F.count("*").alias("month_count"),
        first_rmse.alias(f"{first_model}_rmse"),
        second_rmse.alias(f"{second_model}_rmse"),
        winner.alias("winner"),
    )


def compute_confusion_matrix(pairs_df: DataFrame) -> DataFrame:
    """Compute the stress class confusion matrix per model and dataset, including zero counts."""
    counts_df = pairs_df.groupBy(
        "model_name",
        "dataset",
        stress_color(F.col("actual")).alias("actual"),
        stress_color(F.col("predicted")).alias("predicted"),
    ).count()
    colors = F.lit(list(COLORS))
    pair_count_expr = (
        "sum(if(actual = actual_color AND predicted = predicted_color, count, 0))"
    )
    return (
        counts_df.withColumn("actual_color", F.explode(colors))
        .withColumn("predicted_color", F.explode(colors))
        .groupBy("model_name", "dataset", "actual_color", "predicted_color")
        .agg(
            F.expr(f"{pair_count_expr} AS pairs"),
            F.expr(
                f"try_divide({pair_count_expr}, sum(if(actual = actual_color, count, 0))) AS share"
            ),
        )
    )
