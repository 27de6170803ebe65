"""Data profiling for landed imagery. Scenes can be skewed: one may hold much of the pixel data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.geometry import bounding_box
from verdigrid.functions.spectral import flags_cloud
from verdigrid.operators.imagery import PIXEL_KEY, with_indices
from verdigrid.operators.skew import AdaptivePartitioner

_QUANTILE_ACCURACY = 1_000
_LOG2_SKETCH_BUCKETS = 14


def profile_scenes(pixels: DataFrame) -> DataFrame:
    """Compute row count, distinct/cloudy/invalid pixel counts, mean NDVI and bounds per scene."""
    partitioner = AdaptivePartitioner(pixels, ["scene_id"])
    cloudy = flags_cloud(F.col("qa60")).alias("cloudy")
    salted = partitioner.deal(
        with_indices(pixels).select(*PIXEL_KEY, "ndvi", cloudy), "lon", "lat"
    )
    deduplicated = salted.groupBy(*salted.columns).agg(F.count("*").alias("copies"))
    return deduplicated.groupBy("scene_id").agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("pixels"),
        F.count_if("cloudy").alias("cloud_pixels"),
        F.count_if(F.isnull("ndvi")).alias("invalid_pixels"),
        F.avg("ndvi").alias("mean_ndvi"),
        *bounding_box(),
    )


def compare_cloud_limits(pixels: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute the number of qualifying scenes and their ground coverage per month and cloud limit.

    A position is covered if and only if its least cloudy valid row is below the limit, so one
    minimum per position is enough to evaluate all limits.
    """
    with_month = with_indices(pixels).withColumn("obs_date", month_start("sensed_at"))

    def count_below_limits(
        name: str, keys: Sequence[str], cloud_cover: str
    ) -> DataFrame:
        min_cloud = with_month.groupBy("obs_date", *keys).agg(
            F.expr(f"min({cloud_cover}) AS clearest")
        )
        counts = ", ".join(f"count_if(clearest < {limit:d})" for limit in limits)
        return min_cloud.groupBy("obs_date").agg(
            F.expr(f"array({counts}) AS {name}"), F.expr(f"count(*) AS all_{name}")
        )

    scenes = count_below_limits("scenes", ["scene_id"], "cloud_pct")
    positions = count_below_limits(
        "positions", ["lon", "lat"], "if(ndvi IS NULL, NULL, cloud_pct)"
    )
    return (
        scenes.join(positions, "obs_date")
        .select("*", F.posexplode(F.lit(list(limits))).alias("slot", "cloud_limit"))
        .selectExpr(
            "obs_date",
            "cloud_limit",
            "scenes[slot] AS scenes",
            "positions[slot] AS covered",
            "positions[slot] / all_positions AS coverage",
        )
    )


def estimate_scene_quantiles(pixels: DataFrame) -> DataFrame:
    """Estimate each scene's 10th, 50th and 90th NDVI percentiles, with at most 0.1% rank error."""
    values = (
        with_indices(pixels)
        .select(*PIXEL_KEY, "ndvi")
        .filter("ndvi IS NOT NULL")
        .distinct()
    )
    quantiles = values.groupBy("scene_id").agg(
        F.count("*").alias("pixels"),
        F.percentile_approx("ndvi", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "spread"
        ),
    )
    return quantiles.selectExpr(
        "scene_id", "pixels", "spread[0] AS p10", "spread[1] AS p50", "spread[2] AS p90"
    )


def estimate_coverage(pixels: DataFrame) -> DataFrame:
    """Estimate distinct position and scene counts per month, per year and overall.

    The pixels are scanned once; yearly and overall counts merge the monthly HyperLogLog sketches.
    """
    monthly_sketches = pixels.groupBy(month_start("sensed_at").alias("month")).agg(
        F.count("*").alias("landed_rows"),
        F.hll_sketch_agg(F.xxhash64("lon", "lat"), _LOG2_SKETCH_BUCKETS).alias(
            "pixels"
        ),
        F.hll_sketch_agg("scene_id", _LOG2_SKETCH_BUCKETS).alias("scenes"),
    )
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("pixels")).alias("pixels"),
            F.hll_sketch_estimate(F.hll_union_agg("scenes")).alias("scenes"),
        )
    )
