"""Quantiles for groups of any size, with optional frequency weights.

Spark's exact ``percentile`` holds a group's distinct values in one task's memory, so it is used
only for groups that are known to be small. For larger groups, a sketch bounds each quantile, and
the few values within the bounds are ranked by a range-partitioned sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.functions.nulls import clip
from verdigrid.operators.skew import (
    fits_in_one_task,
    materialize_for_join,
    split_hot_keys,
)
from verdigrid.workspace import materialize, materialize_with_count

_SKETCH_ACCURACY = 10_000
_SKETCH_POINTS = 2_500
RANK_ERROR = 1 / _SKETCH_ACCURACY + 1 / _SKETCH_POINTS
"""Maximum rank error of an approximate quantile, as a fraction of the group size."""


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
    total_rows: int | None = None,
) -> DataFrame:
    """Return each group's ``row_count`` and an array of interpolated quantiles per column.

    ``probabilities`` must be ascending. Nulls are ignored, and an all-null column yields null.
    ``weight`` names a frequency weight column. ``df`` is scanned more than once, so it should be
    stored or checkpointed; ``total_rows`` is its row count, if known.
    """
    frequency = F.col(weight) if weight else F.lit(1).cast("long")
    regular_df, hot_df = split_hot_keys(df, keys, total_rows)
    row_count = F.count("*").alias("row_count")
    results = []
    if regular_df is not None:
        probability_array = F.lit(list(probabilities))
        quantiles = [
            F.percentile(name, probability_array, frequency).alias(name)
            for name in columns
        ]
        results.append(regular_df.groupBy(*keys).agg(row_count, *quantiles))
    if hot_df is not None:
        values = unpivot_values(hot_df, keys, columns, frequency)
        hot_quantiles = _select_quantiles(values, [*keys, "variable"], probabilities)
        with_counts = hot_quantiles.unionByName(
            hot_df.groupBy(*keys).agg(row_count), allowMissingColumns=True
        )
        quantiles = [_collect_quantile_array(name).alias(name) for name in columns]
        results.append(
            with_counts.groupBy(*keys).agg(
                F.max("row_count").alias("row_count"), *quantiles
            )
        )
    return reduce(DataFrame.unionByName, results)


def unpivot_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], weight: Column
) -> DataFrame:
    """Unpivot to one row of ``keys``, ``weight``, ``variable`` and ``value`` per non-null value."""
    weighted = df.select(*keys, weight.alias("weight"), *columns)
    unpivoted = weighted.unpivot([*keys, "weight"], list(columns), "variable", "value")
    return unpivoted.filter(F.col("value").isNotNull())


def build_rank_sketch(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a bounded number of values per group, each with its estimated cumulative weight.

    Spark's sketch does not support weights, so each row is added to one sketch per set bit of its
    weight. Evenly spaced points from these sketches (at most 63) are then merged. The result has
    ``value``, ``rank`` and the group's exact ``total`` weight.
    """
    bits = F.explode(F.sequence(F.lit(0), F.length(F.bin("weight")) - 1)).alias("bit")
    probabilities_csv = ",".join(
        repr((point + 0.5) / _SKETCH_POINTS) for point in range(_SKETCH_POINTS)
    )
    probability_array = F.split(F.lit(probabilities_csv), ",").cast("array<double>")
    sketches = (
        values.select("*", bits)
        .filter(F.getbit("weight", "bit") == 1)
        .groupBy(*keys, "bit")
        .agg(
            F.expr("shiftleft(count(*), bit)").alias("mass"),
            F.percentile_approx("value", probability_array, _SKETCH_ACCURACY).alias(
                "points"
            ),
        )
    )
    group_window = Window.partitionBy(*keys)
    points = sketches.withColumn("total", F.sum("mass").over(group_window)).select(
        *keys, "total", "mass", F.explode("points").alias("value")
    )
    rank = F.sum(F.col("mass") / _SKETCH_POINTS).over(group_window.orderBy("value"))
    return points.select(*keys, "total", "value", rank.alias("rank"))


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the smallest ``value`` whose ``rank`` is at least the given rank."""
    return F.min(F.when(F.col("rank") >= rank, F.col("value")))


def _select_quantiles(
    values: DataFrame, keys: list[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute the exact ``quantile`` for each group and ``probability``."""
    quantile_keys = [*keys, "probability"]
    # Clip values to the bounds. This preserves the ranks within them and lets map-side
    # aggregation reduce nearly all rows to two.
    clipped = (
        values.join(
            materialize_for_join(_bracket_quantiles(values, keys, probabilities)), keys
        )
        .withColumn("value", clip(F.col("value"), F.col("low"), F.col("high")))
        .groupBy(*quantile_keys, "total", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    position = F.col("probability") * (F.col("total") - 1)
    neighbors = (
        _with_exact_rank(clipped, quantile_keys)
        .groupBy(*quantile_keys, "total")
        .agg(
            value_at_rank(F.floor(position) + 1).alias("below"),
            value_at_rank(F.ceil(position) + 1).alias("above"),
        )
    )
    below = F.col("below")
    above = F.col("above")
    fraction = position - F.floor(position)
    quantile = F.when(below == above, below).otherwise(
        (1 - fraction) * below + fraction * above
    )
    return neighbors.select(*quantile_keys, quantile.alias("quantile"))


def _bracket_quantiles(
    values: DataFrame, keys: list[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return guaranteed ``low`` and ``high`` bounds for each quantile; null means unbounded."""
    target_rank = F.col("probability") * F.col("total")
    margin = 2 * RANK_ERROR * F.col("total") + 2
    return (
        build_rank_sketch(values, keys)
        .withColumn("probability", F.explode(F.lit(list(probabilities))))
        .groupBy(*keys, "probability", "total")
        .agg(
            value_at_rank(F.when(target_rank > margin, target_rank - margin)).alias(
                "low"
            ),
            value_at_rank(target_rank + margin).alias("high"),
        )
    )


def _with_exact_rank(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add the cumulative ``weight`` by ``value`` as ``rank``, sorting large groups across tasks."""
    counts, row_count = materialize_with_count(counts)
    if fits_in_one_task(row_count):
        value_window = Window.partitionBy(*keys).orderBy("value")
        return counts.withColumn("rank", F.sum("weight").over(value_window))

    range_partitioned = counts.repartitionByRange(*keys, "value")
    # Range boundaries are sampled, so materialize to fix them before anything depends on them.
    sliced = materialize(range_partitioned.withColumn("slice", F.spark_partition_id()))
    slice_weights = sliced.groupBy(*keys, "slice").agg(F.sum("weight").alias("weight"))
    cumulative_weight = F.sum("weight").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = slice_weights.select(
        *keys, "slice", (cumulative_weight - F.col("weight")).alias("offset")
    )
    local_rank = F.sum("weight").over(
        Window.partitionBy(*keys, "slice").orderBy("value")
    )
    return sliced.join(offsets, [*keys, "slice"]).withColumn(
        "rank", F.col("offset") + local_rank
    )


def _collect_quantile_array(variable: str) -> Column:
    entry = F.when(F.col("variable") == variable, F.struct("probability", "quantile"))
    return F.when(F.count(entry) > 0, F.sort_array(F.collect_list(entry))["quantile"])
