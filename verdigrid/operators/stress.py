"""Vegetation stress statistics: extent, duration and transitions between stress classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_number, season
from verdigrid.functions.nulls import sum_or_zero
from verdigrid.functions.stress import COLORS, is_stressed, stress_color
from verdigrid.operators.imagery import INDEX_COLUMNS
from verdigrid.operators.series import (
    aggregate_consecutive_runs,
    lag_by_months,
    with_month_number,
)


def compute_class_shares(panel: DataFrame) -> DataFrame:
    """Compute the cell count, null count and share of cells per month, index and stress class."""
    index_structs = [
        F.struct(
            F.lit(index).alias("index_name"),
            stress_color(F.col(index), index).alias("own_color"),
            F.isnull(index).alias("missing"),
        )
        for index in INDEX_COLUMNS
    ]
    classified = panel.select("obs_date", F.inline(F.array(*index_structs)))
    counts = classified.groupBy(*classified.columns).count()
    return (
        counts.withColumn("color", F.explode(F.lit(list(COLORS))))
        .selectExpr("*", "if(own_color = color, count, 0) AS members")
        .groupBy("obs_date", "index_name", "color")
        .agg(
            F.expr("sum(members) AS cells"),
            F.expr("sum(if(missing, members, 0)) AS without_value"),
            F.expr("sum(members) / sum(count) AS share"),
        )
    )


def find_stressed_runs(panel: DataFrame) -> DataFrame:
    """Find each cell's runs of consecutive stressed months; flag those reaching the latest one."""
    runs = aggregate_consecutive_runs(
        panel.filter(is_stressed(F.col("ndvi"))),
        month_number("obs_date"),
        F.min("obs_date").alias("first_month"),
        F.max("obs_date").alias("last_month"),
        F.count("*").alias("month_count"),
        F.min("ndvi").alias("min_ndvi"),
        sum_or_zero("precipitation").alias("precipitation"),
    )
    latest_month = panel.agg(F.max("obs_date")).scalar()
    return runs.withColumn("ongoing", F.col("last_month") == latest_month)


def count_class_transitions(panel: DataFrame) -> DataFrame:
    """Compute NDVI class transition counts and probabilities by the earlier month's season."""
    observed, cell_window = with_month_number(panel.filter("ndvi IS NOT NULL"))
    transitions = (
        observed.withColumn("previous", lag_by_months("ndvi", 1, cell_window))
        .filter("previous IS NOT NULL")
        .groupBy(
            season(F.add_months("obs_date", -1)).alias("season"),
            stress_color(F.col("previous")).alias("from_color"),
            stress_color(F.col("ndvi")).alias("to_color"),
        )
        .agg(F.count("*").alias("moves"))
    )
    total_transitions = F.sum("moves").over(Window.partitionBy("season", "from_color"))
    return transitions.withColumn("probability", F.col("moves") / total_transitions)


def rank_stressed_areas(indices: DataFrame, areas: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` study areas, ranked by their share of stressed cells."""
    shares = (
        indices.filter("ndvi IS NOT NULL")
        .groupBy("area_id", "obs_date")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_stressed(F.col("ndvi"))).alias("red_cells"),
        )
        .selectExpr("*", "red_cells / cells AS red_share")
    )
    rank_window = Window.partitionBy("obs_date").orderBy(
        F.desc("red_share"), F.desc("cells"), "area_id"
    )
    ranked = shares.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= top_n
    )
    return ranked.join(areas, "area_id").select(
        "obs_date", "rank_no", "area_id", "area_name", "cells", "red_cells", "red_share"
    )
