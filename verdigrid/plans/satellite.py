"""Jobs that process study areas and satellite pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.operators import footprints, grid, imagery, scenes, stress
from verdigrid.operators.centres import monthly_cell_indices
from verdigrid.plans.stages import SATELLITE, StageStore
from verdigrid.sources.tables import read_table

__all__ = [
    "satellite_stage",
    "study_area_validation",
    "grid_cells",
    "scene_selection",
    "pixel_indices",
    "cell_zonal_indices",
    "area_stress_ranking",
    "scene_quality",
    "cloud_limit_sweep",
    "approx_scene_quantiles",
    "approx_pixel_coverage",
]

CLOUD_LIMITS = (5, 10, 20, 30, 50, 100)


def satellite_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Step 1: store the monthly median NDVI and MSI at the centre of every grid cell."""
    return StageStore(spark, out_dir, force).ensure(
        SATELLITE, lambda: monthly_cell_indices(*read_areas_and_pixels(spark, data_dir))
    )


def study_area_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study area's cell and month counts, or its validation error."""
    return grid.validate_areas(read_table(spark, data_dir, "study_areas"))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid cells of every study area, with their bounding boxes and centres."""
    return grid.build_cell_boxes(read_table(spark, data_dir, "study_areas"))


def scene_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the usable scenes for each study area by location, period and cloud cover."""
    return footprints.count_usable_scene_pixels(*read_areas_and_pixels(spark, data_dir))


def pixel_indices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store NDVI and MSI for every pixel of every clear scene."""
    clear_pixels = imagery.filter_clear_pixels(
        read_table(spark, data_dir, "band_pixels")
    )
    indices = imagery.with_indices(clear_pixels).select(
        *imagery.PIXEL_KEY,
        F.to_date("sensed_at").alias("sensed_on"),
        *imagery.INDEX_COLUMNS,
    )
    return StageStore(spark, out_dir).publish("pixel_indices", indices.distinct())


def cell_zonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly zonal mean indices per cell, to check how representative its centre is."""
    return footprints.compute_zonal_indices(*read_areas_and_pixels(spark, data_dir))


def area_stress_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each month's ``top`` study areas, ranked by share of stressed cells."""
    areas, pixels = read_areas_and_pixels(spark, data_dir)
    indices = monthly_cell_indices(areas, pixels, keep_empty=False)
    return stress.rank_stressed_areas(indices, areas, top)


def scene_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingested scene's footprint, duplicates, cloud flags and null-index pixels."""
    return scenes.profile_scenes(read_table(spark, data_dir, "band_pixels"))


def cloud_limit_sweep(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = CLOUD_LIMITS
) -> DataFrame:
    """Compare monthly ground coverage across cloud-cover thresholds, to help choose one."""
    return scenes.compare_cloud_limits(
        read_table(spark, data_dir, "band_pixels"), limits
    )


def approx_scene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate NDVI quantiles for every scene, using bounded memory per scene."""
    return scenes.estimate_scene_quantiles(read_table(spark, data_dir, "band_pixels"))


def approx_pixel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clear-sky ground coverage per month, per year and overall."""
    pixels = read_table(spark, data_dir, "band_pixels")
    return scenes.estimate_coverage(imagery.filter_clear_pixels(pixels))


def read_areas_and_pixels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the study areas and band pixels, the inputs of step 1."""
    return read_table(spark, data_dir, "study_areas"), read_table(
        spark, data_dir, "band_pixels"
    )
