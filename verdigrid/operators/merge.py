"""Merge satellite indices with weather into one cleaned row per cell and month.

The merge is logically a join of satellite and weather rows on cell and date. The join keys are not
unique, so the output can be far larger than the inputs. Cleaning avoids this join: each statistic
depends on only one side, so each row is weighted by the number of joined rows it would produce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.functions.dates import month_start
from verdigrid.functions.nulls import clip
from verdigrid.operators.grid import get_area_keys, get_cell_keys
from verdigrid.operators.pairing import salted_join
from verdigrid.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_values,
    build_rank_sketch,
    value_at_rank,
)
from verdigrid.operators.skew import materialize_for_join, with_group_aggregates
from verdigrid.workspace import materialize, materialize_with_count

# The physically meaningful range of each index.
INDEX_RANGES = {"ndvi": (-1.0, 1.0), "msi": (0.0, 10.0)}

# Values of these measures outside the quantile bounds are treated as errors and masked.
MASKED_MEASURES = ("ndvi", "msi", "temperature_2m", "precipitation")
OUTLIER_QUANTILES = (0.01, 0.99)

PANEL_MEASURES = (*MASKED_MEASURES, "shortwave_radiation")
_SUMMED_MEASURES = ("precipitation", "shortwave_radiation")


def join_readings(
    indices_df: DataFrame,
    weather_df: DataFrame,
    keep_unmatched: bool = True,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join satellite and weather rows, recording each row's source tables in ``side``.

    Coordinates come from the satellite row, falling back to the weather row.
    """
    join_keys = [*get_cell_keys(indices_df), "obs_date", *extra_keys]
    measures = [
        c
        for c in indices_df.columns + weather_df.columns
        if c not in (*join_keys, "lon", "lat")
    ]
    left_df = _cast_obs_date(indices_df).withColumn("has_satellite", F.lit(True))
    right_df = _cast_obs_date(weather_df).withColumn("has_weather", F.lit(True))
    right_df = right_df.withColumnsRenamed({"lon": "weather_lon", "lat": "weather_lat"})
    return salted_join(left_df, right_df, join_keys, keep_unmatched).selectExpr(
        *join_keys,
        """CASE WHEN has_satellite AND has_weather THEN 'both'
            WHEN has_satellite THEN 'satellite' ELSE 'weather' END AS side""",
        "coalesce(lon, weather_lon) AS lon",
        "coalesce(lat, weather_lat) AS lat",
        *measures,
    )


def filter_valid_indices(indices_df: DataFrame) -> DataFrame:
    """Keep satellite rows that have a cell key, a date and at least one index value."""
    index_cols = [name for name in INDEX_RANGES if name in indices_df.columns]
    return filter_valid_weather(indices_df).dropna("all", subset=index_cols)


def filter_valid_weather(weather_df: DataFrame) -> DataFrame:
    """Keep weather rows that have a cell key and a date."""
    return _cast_obs_date(weather_df).dropna(
        subset=[*get_cell_keys(weather_df), "obs_date"]
    )


def clip_indices(df: DataFrame) -> DataFrame:
    """Clip the index columns present in ``df`` to their physical ranges."""
    ranges = {
        name: bounds for name, bounds in INDEX_RANGES.items() if name in df.columns
    }
    return df.withColumns(
        {name: clip(F.col(name), *bounds) for name, bounds in ranges.items()}
    )


def build_weighted_readings(indices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Union the rows of both tables that take part in the merge and add a ``weight`` column.

    A weather row keeps a coordinate only if it is null in at least one matching satellite row.
    """
    unioned_df = (
        filter_valid_indices(indices_df)
        .withColumn("is_satellite", F.lit(True))
        .unionByName(
            filter_valid_weather(weather_df).withColumn("is_satellite", F.lit(False)),
            allowMissingColumns=True,
        )
    )
    count_exprs = {
        "satellite_rows": F.expr("count_if(is_satellite)"),
        "weather_rows": F.expr("count_if(NOT is_satellite)"),
        "without_lon": F.expr("count_if(is_satellite AND lon IS NULL)"),
        "without_lat": F.expr("count_if(is_satellite AND lat IS NULL)"),
    }
    return (
        with_group_aggregates(
            unioned_df, [*get_cell_keys(indices_df), "obs_date"], count_exprs
        )
        .filter("satellite_rows > 0")
        .withColumns(
            {
                "lon": F.expr("if(is_satellite OR without_lon > 0, lon, NULL)"),
                "lat": F.expr("if(is_satellite OR without_lat > 0, lat, NULL)"),
                "weight": F.expr(
                    "if(is_satellite, greatest(weather_rows, 1), satellite_rows)"
                ),
            }
        )
        .drop(*count_exprs)
    )


def compute_outlier_bounds(
    readings_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute an exact ``[low, high]`` array for each measure, per study area or globally."""
    measures = [name for name in MASKED_MEASURES if name in readings_df.columns]
    area_keys = get_area_keys(readings_df)
    bounds_df = compute_exact_quantiles(
        readings_df, area_keys, measures, OUTLIER_QUANTILES, "weight", row_count
    )
    return bounds_df.drop("row_count")


def mask_outliers(readings_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Set values strictly outside :func:`compute_outlier_bounds` to null without dropping rows."""
    area_keys = get_area_keys(readings_df)
    bounds_df = compute_outlier_bounds(readings_df, row_count)
    measures = [name for name in bounds_df.columns if name not in area_keys]
    bounds_df = bounds_df.select(*area_keys, F.struct(*measures).alias("bounds"))
    if area_keys:
        with_bounds_df = readings_df.join(materialize_for_join(bounds_df), area_keys)
    else:
        with_bounds_df = readings_df.withColumn(
            "bounds", materialize(bounds_df).scalar()
        )
    mask_exprs = {
        name: F.expr(
            f"if({name} >= bounds.{name}[0] AND {name} <= bounds.{name}[1], {name}, NULL)"
        )
        for name in measures
    }
    return with_bounds_df.withColumns(mask_exprs).drop("bounds")


def aggregate_monthly_panel(
    readings_df: DataFrame, measures: Sequence[str] = PANEL_MEASURES
) -> DataFrame:
    """Aggregate weighted readings to one row per cell and month.

    Precipitation and radiation are summed (0 if all null); other measures are averaged.
    """

    def aggregate_measure(name: str) -> Column:
        weighted_sum = f"sum({name} * weight)"
        if name in _SUMMED_MEASURES:
            return F.expr(f"coalesce({weighted_sum}, 0D) AS {name}")
        return F.expr(
            f"{weighted_sum} / sum(if({name} IS NULL, NULL, double(weight))) AS {name}"
        )

    return readings_df.groupBy(
        *get_cell_keys(readings_df), month_start("obs_date").alias("obs_date")
    ).agg(
        F.min("lon").alias("lon"),
        F.min("lat").alias("lat"),
        *(aggregate_measure(name) for name in measures if name in readings_df.columns),
    )


def build_merged_panel(
    indices_df: DataFrame,
    weather_df: DataFrame,
    measures: Sequence[str] = PANEL_MEASURES,
) -> DataFrame:
    """Build the cleaned monthly panel for the ``measures`` present in the inputs.

    If there is an ``area_id`` column, each study area is cleaned independently.
    """
    readings_df = build_weighted_readings(indices_df, weather_df)
    selected_cols = {
        *get_cell_keys(readings_df),
        "obs_date",
        "lon",
        "lat",
        "weight",
        *measures,
    }
    readings_df = readings_df.select(
        *(name for name in readings_df.columns if name in selected_cols)
    )
    return aggregate_monthly_panel(
        mask_outliers(*materialize_with_count(clip_indices(readings_df))), measures
    )


def merge_stages(indices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Build the panel like :func:`build_merged_panel`, for inputs unique by cell and month.

    Rows must have coordinates. Each row has at most one match, so a plain join replaces the
    weighting and aggregation.
    """
    join_keys = [*get_cell_keys(indices_df), "obs_date"]
    measures = [
        name
        for name in PANEL_MEASURES
        if name in indices_df.columns + weather_df.columns
    ]
    joined_df = filter_valid_indices(indices_df).join(
        weather_df.drop("lon", "lat"), join_keys, "left"
    )
    joined_df = clip_indices(joined_df.select(*join_keys, "lon", "lat", *measures))
    cleaned_df = mask_outliers(
        *materialize_with_count(joined_df.selectExpr("*", "1L AS weight"))
    )
    summed_measures = [name for name in measures if name in _SUMMED_MEASURES]
    return cleaned_df.select(*joined_df.columns).fillna(0.0, summed_measures)


def get_cleaning_changes(indices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return each raw value that the merge clips or masks, alongside its cleaned value."""
    readings_df = mask_outliers(
        _clip_and_keep_raw(indices_df, weather_df, "cell_id", "obs_date")
    )
    struct_exprs = (
        f"struct('{name}' AS variable, raw.{name} AS delivered, {name} AS cleaned)"
        for name in MASKED_MEASURES
    )
    return (
        readings_df.selectExpr(
            "cell_id", "obs_date", f"inline(array({', '.join(struct_exprs)}))"
        )
        .filter("NOT delivered <=> cleaned")
        .selectExpr("*", "if(cleaned IS NULL, 'masked', 'clipped') AS action")
    )


def audit_cleaning(indices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Report bounds and present, missing, clipped and masked counts for each masked measure."""
    readings_df = _clip_and_keep_raw(indices_df, weather_df, "is_satellite")
    bounds_df = materialize(
        compute_outlier_bounds(readings_df).select(F.struct(*MASKED_MEASURES))
    )

    def weighted_count(condition: str) -> str:
        return f"coalesce(sum(if({condition}, weight, 0)), 0)"

    audit_exprs = [
        f"""struct('{name}' AS variable,
            {weighted_count(f"{name} IS NOT NULL")} AS present,
            {weighted_count("is_satellite")} - {weighted_count(f"{name} IS NOT NULL")} AS missing,
            {weighted_count(f"{name} != raw.{name}")} AS clipped,
            max(bounds.{name}[0]) AS low,
            max(bounds.{name}[1]) AS high,
            {weighted_count(f"{name} < bounds.{name}[0]")} AS masked_low,
            {weighted_count(f"{name} > bounds.{name}[1]")} AS masked_high)"""
        for name in MASKED_MEASURES
    ]
    return (
        readings_df.withColumn("bounds", bounds_df.scalar())
        .selectExpr(f"array({', '.join(audit_exprs)}) AS audits")
        .selectExpr("inline(audits)")
    )


def estimate_outlier_bounds(indices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return each masked measure's value count and approximate bounds from a one-pass sketch."""
    readings_df = clip_indices(build_weighted_readings(indices_df, weather_df))
    low, high = (
        value_at_rank(quantile * F.col("total")) for quantile in OUTLIER_QUANTILES
    )
    estimates_df = (
        build_rank_sketch(
            unpivot_values(readings_df, [], MASKED_MEASURES, F.col("weight")),
            ["variable"],
        )
        .groupBy("variable")
        .agg(F.max("total").alias("present"), low.alias("low"), high.alias("high"))
    )
    variables_df = indices_df.sparkSession.tvf.explode(
        F.lit(list(MASKED_MEASURES))
    ).toDF("variable")
    return variables_df.join(F.broadcast(estimates_df), "variable", "left").fillna(
        0, ["present"]
    )


def _clip_and_keep_raw(
    indices_df: DataFrame, weather_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return checkpointed weighted readings with clipped indices and original values in ``raw``."""
    readings_df = build_weighted_readings(indices_df, weather_df).select(
        *extra_cols, "weight", *MASKED_MEASURES
    )
    return materialize(
        clip_indices(readings_df.withColumn("raw", F.struct(*MASKED_MEASURES)))
    )


def _cast_obs_date(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_date", F.to_date("obs_date"))
