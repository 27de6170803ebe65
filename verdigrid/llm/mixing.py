"""Data mixing with source weights that change over training. No Python runs on the executors.

Training progress runs from 0 to 1. A source's schedule lists its weight at evenly spaced points,
with linear interpolation between them. The integral of the schedule determines how many words the
source contributes, and its cumulative integral is the source's demand: the number of words due at
a given progress. A source's documents keep the same random order in every epoch, and each is
scheduled when the demand reaches its midpoint. Its position is the total demand of all sources at
that point.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.operators import skew
from verdigrid.workspace import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def build_ramped_schedules(
    documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``schedule`` for a mix that starts uniform and ramps linearly.

    ``weights`` are assigned round-robin as the mean weights of the sources, which are sorted by
    code point with nulls last.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    mean = F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    start = F.lit(float(min(weights)))
    sources = documents.select("source").distinct()
    return sources.select("source", F.array(start, 2 * mean - start).alias("schedule"))


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Plan how often and when each row of ``doc_id``, ``source`` and ``text`` is used in training.

    ``schedules`` has one row per ``source``, with a ``schedule`` of weights. The budget is
    ``budget_fraction`` of the total size (by default the word count of ``text``), split among the
    sources by mean weight. Each target is capped at ``max_repeats`` times the size of its source,
    and the excess is redistributed to the others by weight. Documents are never split, so a source
    misses its target by at most half a document.

    Cumulative sizes are computed in ``2 ** bucket_bits`` buckets per source, so no task holds a
    whole source. The bucket count does not affect the result. Only one row per source passes
    through a single partition.

    Returns one row per input row: ``document`` (a struct of all input columns, to avoid name
    collisions), ``size``, ``source_size``, ``target`` and ``positions``, which holds for each
    occurrence the number of training words up to the document's midpoint.

    A null source is treated like any other, and a source without a schedule has target 0. Null and
    empty texts have size 0 and no position; long texts are not truncated. Null ids and duplicate
    rows are treated as ordinary documents. Empty input gives empty output.
    """
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("bigint")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
    rows = documents.select(
        F.struct("*").alias("document"),
        _source_join_key(),
        size.alias("size"),
        shuffle_key.alias("draw"),
        F.shiftright(shuffle_key, 64 - bucket_bits).alias("bucket"),
    )
    buckets = materialize(
        rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("size"))
    )
    sources = buckets.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    demands = _compute_demands(sources, schedules, budget_fraction, max_repeats)

    bucket_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source_key").orderBy("bucket")
    )
    offsets = buckets.select("source_key", "bucket", bucket_offset.alias("start"))
    offsets = offsets.join(skew.materialize_for_join(demands), "source_key")
    bucket_window = Window.partitionBy("source_key", "bucket").orderBy("draw", "size")
    with_midpoints = rows.join(
        offsets.hint("merge"), ["source_key", "bucket"]
    ).withColumn(
        "middle",
        F.col("start")
        + _exclusive_running_sum("size", bucket_window)
        + F.col("size") / 2,
    )
    epoch_midpoints = F.array(
        *(F.col("middle") + n * F.col("source_size") for n in range(max_repeats))
    )
    within_target = F.filter(
        epoch_midpoints, lambda due: (due < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(within_target, _curriculum_position).alias("positions")
    return with_midpoints.select("document", "size", "source_size", "target", positions)


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per occurrence: ``position``, ``repeat`` and ``document``.

    The result is globally sorted by position, with ties broken by id.
    """
    occurrences = plan.select(
        F.posexplode("positions").alias("repeat", "position"), "document"
    )
    return occurrences.orderBy("position", "document.doc_id").select(
        "position", "repeat", "document"
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("source_key")


def _exclusive_running_sum(column: str, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))


def _cumulative_integrals(rates: list[Column]) -> list[Column]:
    """Integrate a piecewise linear rate from progress 0 up to each of its points."""
    areas = [(start + end) / (2 * (len(rates) - 1)) for start, end in pairwise(rates)]
    return list(accumulate(areas, initial=F.lit(0.0)))


def _validate_schedules(schedules: DataFrame) -> tuple[DataFrame, int]:
    """Validate the schedules and return them by source key, with their common number of points."""
    schedule = F.col("schedule").cast("array<double>")
    is_invalid = F.exists(
        schedule, lambda w: ~F.coalesce((w >= 0) & (w < float("inf")), F.lit(False))
    )
    num_points = F.when(~is_invalid & (F.col("rows") == 1), F.size(schedule)).otherwise(
        0
    )
    schedules, metrics = materialize_with_metrics(
        schedules.groupBy(_source_join_key()).agg(
            F.first(schedule).alias("schedule"), F.count("*").alias("rows")
        ),
        F.min(num_points).alias("fewest"),
        F.max(num_points).alias("most"),
    )
    if metrics["fewest"] != metrics["most"] or metrics["most"] in (0, 1):
        raise ValueError(
            "Give each source one schedule, all with the same number (2 or more) of weights >= 0."
        )
    return schedules, metrics["most"] or 2


def _compute_demands(
    sources: DataFrame, schedules: DataFrame, budget_fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target, plus per-source and total rates and demands at each point."""
    schedules, num_points = _validate_schedules(schedules)
    weights = [
        F.coalesce(F.col("schedule")[point], F.lit(0.0)) for point in range(num_points)
    ]
    sources = sources.join(schedules, "source_key", "left").withColumns(
        {
            "weight": _cumulative_integrals(weights)[-1],
            "cap": max_repeats * F.col("source_size"),
        }
    )

    # Water-filling: sources reach their caps in order of cap / weight. A source's `level` is the
    # words per unit of weight left if all earlier sources are capped. The maximum is the solution.
    global_window = Window.partitionBy()
    fill_order = [F.try_divide("cap", "weight"), F.col("source_key")]
    asc_window = Window.orderBy(*map(F.asc_nulls_last, fill_order))
    desc_window = Window.orderBy(*map(F.desc_nulls_first, fill_order))
    remaining = budget_fraction * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", asc_window)
    sources = sources.withColumn(
        "level", F.try_divide(remaining, F.sum("weight").over(desc_window))
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    sources = sources.withColumn("target", F.least("cap", level * F.col("weight")))

    scale = F.coalesce(F.try_divide("target", "weight"), F.lit(0.0))
    rates = [scale * weight for weight in weights]
    mix_rates = [F.sum(rate).over(global_window) for rate in rates]
    return sources.select(
        "source_key",
        "source_size",
        "target",
        F.array(*rates).alias("rates"),
        F.array(*_cumulative_integrals(rates)[:-1]).alias("demands"),
        F.array(*mix_rates).alias("mix_rates"),
        F.array(*_cumulative_integrals(mix_rates)[:-1]).alias("mix_demands"),
    )


def _curriculum_position(due: Column) -> Column:
    """Return the total demand at the point where the row's source demand reaches ``due`` words."""
    num_segments = F.size("demands")
    segment = F.size(F.filter("demands", lambda demand: demand < due)) - 1
    start = F.get("rates", segment)
    end = F.get("rates", segment + 1)
    residual = (due - F.get("demands", segment)) * num_segments
    # Solve start * u + (end - start) * u^2 / 2 = residual, in a form valid for a constant rate too.
    discriminant = F.greatest(start * start + 2 * (end - start) * residual, F.lit(0.0))
    fraction = F.coalesce(
        F.try_divide(2 * residual, start + F.sqrt(discriminant)), F.lit(0.0)
    )
    start = F.get("mix_rates", segment)
    end = F.get("mix_rates", segment + 1)
    segment_demand = fraction * (start + (end - start) * fraction / 2) / num_segments
    return F.round(F.get("mix_demands", segment) + segment_demand).cast("bigint")
