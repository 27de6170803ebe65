"""Utilities for avoiding oversized broadcasts and handling data skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.workspace import materialize_with_count

BROADCAST_ROWS = 500_000
"""Maximum row count for broadcasting a narrow table."""

HEAVY_GROUP_ROWS = 200_000
"""Maximum number of rows from one group that a single task processes."""

TASK_ROWS = 1_000_000
"""Approximate maximum number of narrow rows for a task that holds them all in memory."""

_SAMPLES_PER_HOT_KEY = 400


def fits_in_one_task(row_count: int) -> bool:
    """Return whether a single task can process ``row_count`` rows."""
    return row_count <= HEAVY_GROUP_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is within the limit, or a sort-merge join otherwise.

    The merge hint is needed because Spark's size estimate does not grow when rows are exploded.
    """
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and choose the join strategy from its actual row count.

    Above the broadcast limit it is reshuffled, which lets Spark split skewed partitions on the
    other side. Spark cannot do that when a join directly follows an aggregation on the same key.
    """
    return broadcast_if_small(*materialize_with_count(df))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all shuffle partitions before an exploding or compute-heavy step.

    Without ``keys``, whole rows are hashed. Use that after an aggregation: Spark eliminates a
    shuffle on the same keys as the previous one, and may then coalesce the partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *(keys or [F.xxhash64(*df.columns)]))


class AdaptivePartitioner:
    """Partition by integer ``keys``, salting hot keys to keep task size bounded as data grows.

    One sampling pass estimates the table and group sizes. The partition count scales with the row
    count, and each hot key is split into normal-sized salt buckets (the ``slice`` column). At most
    a few hot keys per partition are collected to the driver.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HEAVY_GROUP_ROWS)
        key_hash = f"xxhash64({', '.join(keys)})"
        sampled_keys = df.selectExpr(f"{key_hash} AS key").sample(
            fraction=fraction, seed=0
        )
        group_sizes = sampled_keys.groupBy("key").agg(
            (F.count("*") / fraction).alias("size")
        )
        num_salts = F.ceil(F.col("size") / HEAVY_GROUP_ROWS)
        hot_keys = F.collect_list(F.when(num_salts > 1, F.struct("key", num_salts)))
        row_count, hot_keys = group_sizes.agg(F.sum("size"), hot_keys).first()

        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._partitions = max(
            shuffle_partitions, math.ceil((row_count or 0) / TASK_ROWS)
        )
        self.keys = [*keys, "slice"]
        self._slices = F.lit(1)
        if hot_keys:
            key_literals = ", ".join(f"{key}L" for key, _ in hot_keys)
            salt_counts = ", ".join(f"{key}L, {count}" for key, count in hot_keys)
            self._slices = F.expr(
                f"if({key_hash} IN ({key_literals}), map({salt_counts})[{key_hash}], 1)"
            )

    def deal(self, df: DataFrame, *salt_columns: str) -> DataFrame:
        """Assign each row to one ``slice`` of its group by hashing ``salt_columns``."""
        return self._partitioned(df, F.pmod(F.hash(*salt_columns), self._slices))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``slice`` of its group, for a salted join on ``keys``."""
        return self._partitioned(df, F.explode(F.sequence(F.lit(0), self._slices - 1)))

    def _partitioned(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("slice", salt).repartition(self._partitions, *self.keys)


def repartition_if_skewed(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of expensive-to-process rows if its largest split would be a straggler.

    Splits are sized by stored bytes, and duplicates compress to almost nothing, so one split can
    hold any fraction of the rows. Counting the rows does not read any columns.
    """
    split_sizes = (
        scan.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    split_count, max_rows, total_rows = split_sizes.agg(
        F.count("*"), F.max("count"), F.sum("count")
    ).first()
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if split_count == 0 or max_rows <= 2 * total_rows / cores:
        return scan
    return scan.repartition(max(cores, split_count), *keys)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``distinct`` has no map-side step and would send all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``df`` into rows whose group fits in one task and rows with hot keys.

    A side known to be empty is ``None``. Keys must not be null; empty ``keys`` means one group.

    Every row ends up on exactly one side. Counting all keys would cost a full shuffle, so group
    sizes are estimated by sampling, and keys above half the limit are treated as hot. The chance
    of missing a group above the limit is below 1e-21. Passing ``row_count`` may avoid that pass.
    """
    if row_count is None and not keys:
        row_count = df.count()
    if row_count is not None and fits_in_one_task(row_count):
        return df, None
    if not keys:
        return None, df
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HEAVY_GROUP_ROWS)
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys, key_count = materialize_with_count(
        sample_counts.filter(F.col("count") > fraction * HEAVY_GROUP_ROWS / 2).drop(
            "count"
        )
    )
    if key_count == 0:
        return df, None
    hot_keys = broadcast_if_small(hot_keys, key_count)
    regular_df, hot_df = (
        df.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return regular_df, hot_df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates as columns, without shuffling all rows of a hot key to one task.

    Regular groups use a window, which costs one shuffle. Rows with hot keys stay in their
    partitions and are joined to their precomputed aggregates.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    group_window = Window.partitionBy(*keys)
    result = regular_df.withColumns(
        {name: agg.over(group_window) for name, agg in aggregates.items()}
    )
    if hot_df is None:
        return result
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return result.unionByName(
        hot_df.join(materialize_for_join(hot_aggregates), list(keys))
    )
