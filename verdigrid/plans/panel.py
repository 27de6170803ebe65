"""Jobs that audit the source tables and merge them into the monthly panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from verdigrid.operators import grid, merge
from verdigrid.operators.reports import summarize_stage
from verdigrid.plans.stages import MERGED, StageStore
from verdigrid.sources.tables import read_table

__all__ = [
    "merge_stage",
    "outer_merge",
    "cleaning_audit",
    "cleaned_values",
    "approx_outlier_bounds",
    "cell_registry",
    "stage_summary",
    "coarse_grid_panel",
]

STAGE_TABLES = ("index_readings", "cell_weather", "cell_history")


def merge_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Step 3: store indices and weather as one clipped, outlier-free row per cell and month."""
    return StageStore(spark, out_dir, force).ensure(
        MERGED,
        lambda: merge.build_merged_panel(*read_indices_and_weather(spark, data_dir)),
    )


def outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the satellite and weather rows before cleaning, flagging unmatched rows."""
    return merge.join_readings(*read_indices_and_weather(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge's exact outlier bounds and its counts of clipped and masked values."""
    return merge.audit_cleaning(*read_indices_and_weather(spark, data_dir))


def cleaned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source value that the merge clips or masks, to trace bad data to its cell."""
    return merge.get_cleaning_changes(*read_indices_and_weather(spark, data_dir))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the merge's outlier bounds with a rank error of at most 0.05%."""
    return merge.estimate_outlier_bounds(*read_indices_and_weather(spark, data_dir))


def cell_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source cells and their overall bounding box, exposing IDs with several positions."""
    return grid.build_cell_registry(read_table(spark, data_dir, "index_readings"))


def stage_summary(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = STAGE_TABLES
) -> DataFrame:
    """Summarize each stage table's row and cell counts, date range, and null or duplicate keys."""
    summaries = (
        summarize_stage(read_table(spark, data_dir, name), name) for name in tables
    )
    return reduce(DataFrame.union, summaries)


def coarse_grid_panel(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Downsample the monthly archive to a grid whose cells are ``factor`` times as wide."""
    history = read_table(spark, data_dir, "cell_history")
    return grid.downsample_grid(history, factor, ["lon", "lat", *merge.PANEL_MEASURES])


def read_indices_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the per-cell satellite index and weather source tables."""
    indices = read_table(spark, data_dir, "index_readings")
    return indices, read_table(spark, data_dir, "cell_weather")
