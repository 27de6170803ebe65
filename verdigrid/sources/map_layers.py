"""Export map markers as GeoJSON (RFC 7946), which mapping tools can open directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import map_date
from verdigrid.functions.geometry import point_region
from verdigrid.operators.skew import materialize_for_join
from verdigrid.sources.store import StoredTable

MARKERS_PER_FILE = 20_000


def write_layers(markers_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one layer per month, replacing existing layers, and return the markers as read back.

    ``lon`` and ``lat`` form the point geometry, which is null if either is null. All columns become
    feature properties. Each file is one ``FeatureCollection`` from one region, and a region with
    more than about ``MARKERS_PER_FILE`` markers is split across several files.
    """
    point = F.struct(
        F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(F.isnotnull("lon") & F.isnotnull("lat"), point).alias("geometry"),
        F.struct(*markers_df.columns).alias("properties"),
    )
    features_df = markers_df.select(
        map_date("obs_date").alias("map_date"),
        point_region(F.col("lon"), F.col("lat")).alias("region"),
        feature.alias("feature"),
    )
    group_keys = ["map_date", "region"]
    file_counts_df = features_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / MARKERS_PER_FILE).alias("files")
    )
    collections_df = (
        features_df.join(materialize_for_join(file_counts_df), group_keys)
        .groupBy(*group_keys, F.pmod(F.xxhash64("feature"), "files"))
        .agg(F.collect_list("feature").alias("features"))
        .selectExpr("'FeatureCollection' AS type", "features", "map_date")
    )
    options = {"ignoreNullFields": "false", "maxRecordsPerFile": "1"}
    layers_table = StoredTable(
        markers_df.sparkSession, output_dir, ["map_date"], "json", options
    )
    return (
        layers_table.replace(collections_df)
        .read()
        .selectExpr("inline(features.properties)")
    )
