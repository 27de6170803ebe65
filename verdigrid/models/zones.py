"""Clustering of grid cells into zones with similar crop calendars."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.operators.grid import get_cell_keys
from verdigrid.workspace import materialize

_MONTHS = range(12)
_MAX_ITERATIONS = 50


def build_crop_calendars(panel: DataFrame) -> DataFrame:
    """Compute mean NDVI per calendar month as ``profile``, for cells with data in all 12 months."""
    monthly_means = ", ".join(
        f"avg(if(month(obs_date) = {month + 1}, ndvi, NULL))" for month in _MONTHS
    )
    profiles = panel.groupBy(*get_cell_keys(panel)).agg(
        F.expr(f"array({monthly_means}) AS profile")
    )
    return profiles.filter(F.size(F.array_compact("profile")) == len(_MONTHS))


def assign_zones(calendars: DataFrame, num_zones: int, seed: int = 7) -> DataFrame:
    """Add each profile's k-means ``zone`` and its Euclidean ``distance`` to the zone centroid."""
    calendars = materialize(calendars)
    if calendars.isEmpty():
        return calendars.selectExpr("*", "0 AS zone", "0D AS distance")
    vectors = calendars.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        predictionCol="zone", k=num_zones, maxIter=_MAX_ITERATIONS, seed=seed
    )
    clustered = kmeans.fit(vectors).transform(vectors).drop("features")
    monthly_means = ", ".join(f"avg(profile[{month}])" for month in _MONTHS)
    # Safe to broadcast: there is only one row per zone.
    centroids = F.broadcast(
        clustered.groupBy("zone").agg(F.expr(f"array({monthly_means}) AS mean"))
    )
    squared_distance = " + ".join(
        f"pow(profile[{month}] - mean[{month}], 2)" for month in _MONTHS
    )
    return clustered.join(centroids, "zone").selectExpr(
        *clustered.columns, f"sqrt({squared_distance}) AS distance"
    )
