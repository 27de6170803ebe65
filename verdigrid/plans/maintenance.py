"""Jobs that update stored tables incrementally, recomputing only what new input affects.

Every update is safe to retry and can be interrupted at any point without corrupting the table.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.functions.dates import in_months, month_start
from verdigrid.functions.geometry import cell_region
from verdigrid.operators import weather
from verdigrid.operators.centres import (
    CELL_MONTH,
    COMPOSITE_KEY,
    CellCentres,
    monthly_cell_indices,
)
from verdigrid.operators.features import FeatureSettings, engineer_features
from verdigrid.operators.grid import get_cell_keys
from verdigrid.operators.merge import build_merged_panel
from verdigrid.operators.months import collect_distinct_dates
from verdigrid.operators.skew import materialize_for_join
from verdigrid.plans.panel import read_indices_and_weather
from verdigrid.plans.satellite import read_areas_and_pixels
from verdigrid.plans.stages import FEATURES, REGION_COLUMN, SATELLITE, StageStore
from verdigrid.sources.store import StoredTable
from verdigrid.sources.tables import read_table
from verdigrid.workspace import materialize

__all__ = [
    "late_scene_upsert",
    "panel_upsert",
    "feature_refresh",
    "complete_weather_store",
]

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMNS = ("obs_date",)
WEATHER_STORE = "weather_store"


def late_scene_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert late-arriving scenes into the satellite table and return the changes.

    A scene is late if it was published on or after ``published_from``. If the table does not
    exist, it is first built from the earlier scenes.
    """
    areas, pixels = read_areas_and_pixels(spark, data_dir)
    is_late = F.col("published_at") >= F.lit(published_from)
    table = StageStore(spark, out_dir).table(SATELLITE, MONTH_PARTITION_COLUMNS)
    if not table.exists():
        table.replace(monthly_cell_indices(areas, pixels.filter(~is_late)))
    return ingest_pixels(table, areas, pixels, pixels.filter(is_late))


def ingest_pixels(
    table: StoredTable, areas: DataFrame, all_pixels: DataFrame, new_pixels: DataFrame
) -> DataFrame:
    """Recompute the cell-months affected by ``new_pixels`` and return their old and new values.

    A median cannot be updated incrementally, so the affected months are re-read from
    ``all_pixels``, which must include the new pixels.
    """
    centres = CellCentres(areas)
    key = list(CELL_MONTH)
    affected = materialize_for_join(
        centres.pixel_counts(new_pixels).withColumnRenamed("pixels", "new_pixels")
    )
    months = collect_distinct_dates(affected)

    pixels = all_pixels.filter(in_months(F.col("sensed_at"), months))
    composites = centres.composites(pixels, only=affected).join(
        affected, list(COMPOSITE_KEY)
    )
    stored = table.read().filter(F.col("obs_date").isin(months))
    old_values = stored.selectExpr(*key, "ndvi AS old_ndvi", "msi AS old_msi")
    changes = materialize(centres.at_cells(composites).join(old_values, key))
    updates = changes.filter("NOT (ndvi <=> old_ndvi AND msi <=> old_msi)")
    table.upsert(updates.select(*stored.columns), key)
    return changes.select(*key, "new_pixels", "old_ndvi", "old_msi", "ndvi", "msi")


def panel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the source tables, upsert them into the stored archive and return the archive.

    If the archive does not exist, it is initialized from ``cell_history``.
    """
    archive = StageStore(spark, out_dir).table("archive", MONTH_PARTITION_COLUMNS)
    if not archive.exists():
        archive.replace(read_table(spark, data_dir, "cell_history"))
    return upsert_panel(
        archive, build_merged_panel(*read_indices_and_weather(spark, data_dir))
    )


def upsert_panel(archive: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert panel rows by cell and month, and return the archive with each row's ``origin``."""
    key = [*get_cell_keys(updates), "obs_date"]
    updates = materialize(updates)
    existing_keys = archive.read().select(*key, F.lit("replaced").alias("origin"))
    origins = (
        updates.select(*key)
        .join(existing_keys, key, "left")
        .fillna("inserted", ["origin"])
    )
    stored = archive.upsert(updates, key).read()
    return stored.join(origins, key, "left").fillna("kept", ["origin"])


def feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's latest month into the feature table and report what changed.

    If the feature table does not exist, it is first built from the earlier months.
    """
    history = read_table(spark, data_dir, "cell_history")
    is_new = F.col("obs_date") == F.lit(history.agg(F.max("obs_date")).first()[0])
    table = StageStore(spark, out_dir).table(FEATURES, [REGION_COLUMN])
    if not table.exists():
        table.replace(_with_region(engineer_features(history.filter(~is_new))))
    return refresh_features(table, history.filter(is_new)).select(
        "cell_id",
        "obs_date",
        "ndvi",
        "ndvi_lag_1",
        "ndvi_lag_12",
        "ndvi_rolling_12",
        "temperature_2m_normalized",
        "precipitation_normalized",
        "ndvi_next",
        "origin",
    )


def refresh_features(
    table: StoredTable,
    new_rows: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Upsert new or revised panel rows into a feature table and return it with ``origin``.

    A new row changes all z-scores of its cell, so the cell's full series is recomputed from the
    panel columns stored in the feature table. Only regions with new rows are rewritten.
    """
    cell_keys = get_cell_keys(new_rows)
    affected_cells = materialize_for_join(
        new_rows.groupBy(*cell_keys).agg(F.collect_set("obs_date").alias("new_months"))
    )
    is_new = F.array_contains("new_months", F.col("obs_date"))
    is_region_partitioned = table.manifest().partition_by == [REGION_COLUMN]
    stored = (
        table.read_around(_with_region(affected_cells))
        if is_region_partitioned
        else table.read()
    )
    existing_rows = (
        stored.join(affected_cells, cell_keys).filter(~is_new).select(*new_rows.columns)
    )
    table.upsert(
        _with_region(engineer_features(new_rows.union(existing_rows), settings)),
        cell_keys,
    )

    origin = F.when(is_new, "inserted").when(~is_new, "updated").otherwise("kept")
    with_origin = (
        table.read()
        .join(affected_cells, cell_keys, "left")
        .withColumn("origin", origin)
    )
    return with_origin.drop("new_months", REGION_COLUMN)


def _with_region(df: DataFrame) -> DataFrame:
    return df.withColumn(REGION_COLUMN, cell_region("cell_id"))


def complete_weather_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Backfill missing months and rebuild corrupt ones in the monthly point weather store.

    If ``before`` is given, only months that end before that date are considered.
    """
    hourly = read_table(spark, data_dir, "weather_hourly")
    if before:
        hourly = hourly.filter(F.col("valid_time") < F.lit(before.replace(day=1)))
    store = StageStore(spark, out_dir).table(WEATHER_STORE, MONTH_PARTITION_COLUMNS)
    backfill_months(store, hourly)
    return store.read()


def backfill_months(store: StoredTable, hourly: DataFrame) -> list[date]:
    """Compute point weather for the store's missing or corrupt months and return those months.

    The store is partitioned by month and records a checksum per partition. A month is complete
    only if its files still match that checksum. Each row has the ``run_no`` of the run that
    wrote it.
    """
    metadata = store.notes()
    expected_checksums = metadata.get("fingerprints", {})
    actual_checksums = (
        _compute_monthly_checksums(store.read(skip_damaged=True))
        if expected_checksums
        else {}
    )
    complete_months = {
        month
        for month, checksum in actual_checksums.items()
        if expected_checksums.get(month) == checksum
    }
    source_months = collect_distinct_dates(
        hourly.select(month_start("valid_time").alias("obs_date"))
    )
    pending_months = [
        month for month in source_months if month.isoformat() not in complete_months
    ]
    log.info(
        "%d months are finished and %d are to be computed.",
        len(complete_months),
        len(pending_months),
    )
    if pending_months or not store.exists():
        run_no = metadata.get("run_no", 0) + 1
        readings = weather.normalize_hourly_readings(
            hourly.filter(in_months(F.col("valid_time"), pending_months))
        )
        monthly = weather.point_months(readings).drop("hour_count")
        monthly = materialize(monthly.withColumn("run_no", F.lit(run_no)))
        store.replace_partitions(
            monthly,
            run_no=run_no,
            fingerprints=expected_checksums | _compute_monthly_checksums(monthly),
        )
    return pending_months


def _compute_monthly_checksums(df: DataFrame) -> dict[str, list[int]]:
    """Return each month's row count and a checksum over all columns."""
    checksums = df.groupBy("obs_date").agg(
        F.count("*"), F.bit_xor(F.xxhash64(*df.columns))
    )
    return {month.isoformat(): checksum for month, *checksum in checksums.collect()}
