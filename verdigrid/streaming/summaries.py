"""Incremental aggregates that stay exact no matter how late a row or its revision arrives.

No watermark can ever finalize a month, and the inputs are the largest tables, so ingested rows are
kept in stored tables instead of streaming state. These tables are partitioned by month and region.
Each micro-batch reads only the affected partitions and recomputes only the affected positions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.geometry import (
    PIXEL_REGION_DEGREES,
    REGION_DEGREES,
    cell_region,
    point_region,
    tile_index,
)
from verdigrid.operators import imagery, weather
from verdigrid.operators.skew import repartition_if_skewed, materialize_for_join
from verdigrid.plans.stages import StageStore
from verdigrid.sources import payloads
from verdigrid.sources.store import StoredTable
from verdigrid.sources.tables import stream_table
from verdigrid.streaming.running import (
    TriggerSettings,
    append_idempotent,
    stream_into_table,
)
from verdigrid.workspace import materialize

__all__ = ["stream_pixel_composite", "stream_weather_monthly", "stream_payload_upsert"]

_PARTITION_COLUMNS = ("obs_date", "region")
_POSITION_MONTH_KEY = ["obs_date", "lon", "lat"]

# Below this partition size, creating and listing files costs more than processing the rows.
_ROWS_PER_PARTITION = 100_000


def stream_pixel_composite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update each pixel's monthly median NDVI and MSI as scenes arrive."""
    pixels = stream_table(spark, data_dir, "band_pixels", pace.files_per_batch)
    samples = imagery.with_indices(imagery.filter_clear_pixels(pixels)).select(
        *imagery.PIXEL_KEY,
        month_start("sensed_at").alias("obs_date"),
        *imagery.INDEX_COLUMNS,
    )

    def compute_composite(df: DataFrame) -> DataFrame:
        return imagery.compute_median_composite(df, ["lon", "lat", "obs_date"])

    stages = StageStore(spark, out_dir)
    return _maintain_summary(
        samples,
        compute_composite,
        stages,
        "pixel_composite",
        pace,
        PIXEL_REGION_DEGREES,
    )


def stream_weather_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Update monthly weather aggregates per point as hourly readings and revisions arrive."""
    hourly = stream_table(spark, data_dir, "weather_hourly", pace.files_per_batch)
    readings = weather.normalize_hourly_readings(hourly).withColumn(
        "obs_date", month_start("valid_time")
    )
    stages = StageStore(spark, out_dir)
    return _maintain_summary(
        readings, weather.point_months, stages, "point_months", pace
    )


def stream_payload_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert weather payloads into one row per cell and day, and quarantine invalid payloads.

    Existing and incoming rows are deduplicated by the same rule, so arrival order does not matter.
    """
    stages = StageStore(spark, out_dir)
    table = stages.table("cell_days", ["month", "region"])
    quarantine = stages.table("quarantine/streamed_payloads", ["fetched_in"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_payloads(repartition_if_skewed(batch_df, "payload_id"))
        parsed = materialize(payloads.without_usable_bodies(parsed))
        with_fetch_month = parsed.withColumn("fetched_in", month_start("fetched_at"))
        append_idempotent(
            quarantine, lambda: payloads.rejected_payloads(with_fetch_month), batch_id
        )
        quarantine.compact()
        daily_df = payloads.payload_days(
            parsed.withColumn("region", cell_region("cell_id")), "region"
        )
        daily_df = daily_df.drop("lon", "lat").withColumn(
            "month", month_start("obs_date")
        )
        table.merge(
            daily_df,
            lambda existing: weather.latest_days(
                existing.unionByName(daily_df), "month", "region"
            ),
        )

    payload_stream = stream_table(
        spark, data_dir, "daily_payloads", pace.files_per_batch
    )
    return stream_into_table(payload_stream, table, upsert_batch, pace).drop(
        "day_no", "month", "region"
    )


def _maintain_summary(
    stream_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    stages: StageStore,
    name: str,
    pace: TriggerSettings,
    region_widths: Sequence[float] = (REGION_DEGREES,),
) -> DataFrame:
    """Incrementally maintain the result of applying ``summarize`` to all ingested rows.

    Each aggregation group must lie within a single month and position. The first batch determines
    which of ``region_widths`` (in ascending order) partitions both the input and summary tables.
    """
    input_table = stages.table(f"{name}_inputs", _PARTITION_COLUMNS)
    summary_table = stages.table(name, _PARTITION_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if input_table.exists() or len(region_widths) == 1:
            width = input_table.notes().get("region_width", region_widths[0])
        else:
            width = _choose_region_width(batch_df, region_widths)
        region = point_region(F.col("lon"), F.col("lat"), width)
        with_region = batch_df.withColumn("region", region)
        append_idempotent(
            input_table, lambda: with_region, batch_id, region_width=width
        )
        updates_df = summarize(get_affected_rows(input_table)).withColumn(
            "region", region
        )
        if summary_table.exists():
            summary_table.upsert(materialize(updates_df), _POSITION_MONTH_KEY)
        else:
            summary_table.replace(updates_df)
        input_table.compact()

    return stream_into_table(stream_df, summary_table, process_batch, pace).drop(
        "region"
    )


def _choose_region_width(df: DataFrame, widths: Sequence[float]) -> float:
    """Return the smallest width whose average partition size exceeds ``_ROWS_PER_PARTITION``.

    ``widths`` must be in ascending order. Falls back to the largest width if none qualifies.
    """
    partition_hashes = (
        F.xxhash64("obs_date", tile_index("lon", width), tile_index("lat", width))
        for width in widths[:-1]
    )
    row_count, *partition_counts = df.agg(
        F.count("*"), *map(F.approx_count_distinct, partition_hashes)
    ).first()
    max_partitions = row_count / _ROWS_PER_PARTITION
    return next(
        (
            width
            for width, count in zip(widths, partition_counts)
            if count < max_partitions
        ),
        widths[-1],
    )


def get_affected_rows(input_table: StoredTable) -> DataFrame:
    """Return the rows of the latest write, plus earlier rows with the same position and month."""
    manifest = input_table.manifest()
    new_rows = input_table.read(versions=[manifest.version])
    history_filters = set(manifest.written_partitions), range(manifest.version)
    if not manifest.folders(*history_filters):
        return new_rows
    affected_keys = materialize_for_join(
        new_rows.select(*_POSITION_MONTH_KEY).distinct()
    )
    return new_rows.unionByName(
        input_table.read(*history_filters).join(
            affected_keys, _POSITION_MONTH_KEY, "left_semi"
        )
    )
