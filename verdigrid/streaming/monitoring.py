"""Streaming alerts and forecast error metrics for per-cell feeds.

These queries use Spark's built-in state store, which holds a few small entries per cell and month.
No watermark is set, because rows must be processed no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.accuracy import mae, rmse
from verdigrid.functions.stress import is_stressed, stress_color
from verdigrid.operators.forecasts import get_scored_pairs
from verdigrid.operators.skew import deduplicate_within_batches
from verdigrid.plans.stages import StageStore
from verdigrid.sources.tables import stream_table
from verdigrid.streaming.running import TriggerSettings, stream_into_table, run_stream
from verdigrid.workspace import materialize, resolve_output_dir

__all__ = ["stream_stress_alerts", "stream_forecast_errors"]


def stream_stress_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append an alert when a cell's NDVI drops into the red class from one month to the next."""
    alerts = detect_stress_onsets(
        stream_table(spark, data_dir, "cell_history", pace.files_per_batch)
    )
    location = f"{resolve_output_dir(spark, out_dir)}/stress_alerts"
    writer = alerts.writeStream.format("parquet").option("path", f"{location}/alerts")
    run_stream(spark, writer, location, pace)
    return spark.read.schema(alerts.schema).parquet(f"{location}/alerts")


def detect_stress_onsets(observations: DataFrame) -> DataFrame:
    """Return stressed months that follow an unstressed month, regardless of arrival order."""
    stressed = is_stressed(F.col("ndvi"))
    previous_unstressed = observations.filter(~stressed).select(
        "cell_id",
        F.add_months("obs_date", 1).alias("obs_date"),
        F.col("ndvi").alias("previous_ndvi"),
    )
    return (
        observations.filter(stressed)
        .select("cell_id", "obs_date", "lon", "lat", "ndvi")
        .join(previous_unstressed, ["cell_id", "obs_date"])
        .withColumn("previous_color", stress_color(F.col("previous_ndvi")))
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update each model's monthly bias, MAE and RMSE as scored forecasts arrive."""
    key_columns = ["model_name", "obs_date"]
    error = F.col("actual") - F.col("predicted")
    forecasts = stream_table(spark, data_dir, "forecast_log", pace.files_per_batch)
    error_metrics = (
        get_scored_pairs(deduplicate_within_batches(forecasts))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
        )
    )
    table = StageStore(spark, out_dir).table("forecast_errors")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(batch_df), key_columns, batch_id=batch_id)

    return stream_into_table(
        error_metrics, table, upsert_batch, pace, output_mode="update"
    )
