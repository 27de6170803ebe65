"""Incremental join of two input streams that arrive independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.geometry import cell_region
from verdigrid.operators.merge import (
    clip_indices,
    join_readings,
    filter_valid_indices,
    filter_valid_weather,
)
from verdigrid.plans.stages import StageStore
from verdigrid.sources.store import StoredTable
from verdigrid.sources.tables import stream_table
from verdigrid.streaming.running import (
    TriggerSettings,
    append_idempotent,
    stream_into_table,
)

__all__ = ["stream_merge"]


def stream_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Join satellite and weather rows, appending each match as soon as both sides have arrived.

    A matching row can arrive arbitrarily late, and one join key can have many rows. A stream-stream
    join would keep such a key in one state partition indefinitely, so the deduplicated inputs are
    kept in a state table instead, and each micro-batch is joined with the month and region
    partitions it affects.
    """
    indices_df, weather_df = (
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in ("index_readings", "cell_weather")
    )
    partition_columns = {
        "month": month_start("obs_date"),
        "region": cell_region("cell_id"),
    }
    inputs_df = (
        filter_valid_indices(indices_df)
        .withColumn("is_satellite", F.lit(True))
        .unionByName(
            filter_valid_weather(weather_df).withColumn("is_satellite", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(partition_columns)
    )
    stage_store = StageStore(spark, out_dir)
    state_table, matches_table = (
        stage_store.table(name, list(partition_columns))
        for name in ("matches_inputs", "matches")
    )

    def build_new_pairs() -> DataFrame:
        return _join_new_pairs(
            state_table, indices_df.columns, weather_df.columns
        ).withColumns(partition_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            state_table, lambda: _filter_new_rows(batch_df, state_table), batch_id
        )
        append_idempotent(matches_table, build_new_pairs, batch_id)
        state_table.compact()
        matches_table.compact()

    return stream_into_table(inputs_df, matches_table, process_batch, pace).drop(
        *partition_columns
    )


def _filter_new_rows(batch_df: DataFrame, state_table: StoredTable) -> DataFrame:
    """Deduplicate the batch and drop rows already seen in earlier batches."""
    distinct_df = batch_df.distinct()
    return (
        distinct_df.subtract(state_table.read_around(batch_df))
        if state_table.exists()
        else distinct_df
    )


def _join_new_pairs(
    state_table: StoredTable, index_columns: list[str], weather_columns: list[str]
) -> DataFrame:
    """Return the joined pairs in which at least one side arrived in the latest batch."""
    manifest = state_table.manifest()
    previous_df = state_table.read(
        manifest.written_partitions, range(manifest.version)
    ).withColumn("is_new", F.lit(False))
    combined_df = previous_df.union(
        state_table.read(versions=[manifest.version]).withColumn("is_new", F.lit(True))
    )
    # New satellite rows join to both new and old weather; old ones join only to new weather.
    new_weather_key_sql = (
        "explode(if(is_new, array(true, false), array(true))) AS new_weather"
    )
    pairs_df = join_readings(
        combined_df.filter("is_satellite").selectExpr(
            *index_columns, new_weather_key_sql
        ),
        combined_df.filter("NOT is_satellite").selectExpr(
            *weather_columns, "is_new AS new_weather"
        ),
        keep_unmatched=False,
        extra_keys=["new_weather"],
    )
    return clip_indices(pairs_df).drop("side", "new_weather")
