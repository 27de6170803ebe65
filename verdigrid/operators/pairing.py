"""Salted equi-join for keys that may be heavily skewed on both sides."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.operators import skew
from verdigrid.workspace import materialize, materialize_with_count

_MAX_SALT_BUCKETS = 4096


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    keep_unmatched: bool,
) -> DataFrame:
    """Run an inner join, or a full outer join if ``keep_unmatched`` is set, salting hot keys.

    Spark does not split hot keys in a full outer join, and does not detect keys with few input
    rows but a large join output. This function salts both sides of such keys and joins each pair
    of salt buckets separately. The two sides must not share column names other than the join keys.
    """
    join_keys = list(join_keys)
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    how = "full" if keep_unmatched else "inner"
    # Null keys never match, so exclude them from the join to avoid skewing one shuffle partition.
    unmatched_dfs = [left_df.filter(~keys_not_null), right_df.filter(~keys_not_null)]
    left_df = left_df.filter(keys_not_null)
    right_df = right_df.filter(keys_not_null)

    hot_keys_df, hot_key_count = materialize_with_count(
        _find_hot_keys(left_df, right_df, join_keys)
    )
    if hot_key_count == 0:
        result_df = left_df.join(right_df, join_keys, how)
    else:
        hot_keys_df = skew.broadcast_if_small(hot_keys_df, hot_key_count)
        hot_left_df = left_df.join(hot_keys_df, join_keys)
        hot_right_df = right_df.join(hot_keys_df, join_keys)
        unmatched_dfs += [
            hot_left_df.filter("right_slices = 0"),
            hot_right_df.filter("left_slices = 0"),
        ]
        unsalted_df = left_df.join(hot_keys_df, join_keys, "left_anti").join(
            right_df.join(hot_keys_df, join_keys, "left_anti"), join_keys, how
        )
        salted_df = _add_salt(hot_left_df, join_keys, "left", "right").join(
            _add_salt(hot_right_df, join_keys, "right", "left").hint("merge"),
            [*join_keys, "left_slice", "right_slice"],
        )
        result_df = unsalted_df.unionByName(salted_df.select(*unsalted_df.columns))

    output_cols = result_df.columns
    for unmatched_df in unmatched_dfs if keep_unmatched else ():
        result_df = result_df.unionByName(unmatched_df, allowMissingColumns=True)
    return result_df.select(*output_cols)


def _find_hot_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Find keys with too many input or output rows for one task, with salt bucket counts per side."""
    tagged_keys_df = left_df.select(*join_keys, F.lit(True).alias("is_left")).union(
        right_df.select(*join_keys, F.lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(*join_keys).agg(
        F.expr("double(count_if(is_left)) AS left_rows"),
        F.expr("double(count_if(NOT is_left)) AS right_rows"),
    )

    def bucket_count(side: str) -> Column:
        uncapped_count = F.ceil(
            F.col(f"{side}_rows") / math.sqrt(skew.HEAVY_GROUP_ROWS)
        )
        return F.least(uncapped_count, F.lit(_MAX_SALT_BUCKETS)).alias(f"{side}_slices")

    join_cost = F.expr("greatest(left_rows * right_rows, left_rows + right_rows)")
    return key_counts_df.filter(join_cost > skew.HEAVY_GROUP_ROWS).select(
        *join_keys, bucket_count("left"), bucket_count("right")
    )


def _add_salt(
    df: DataFrame, join_keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every salt bucket of the other side."""
    # Salting by row ID spreads even identical rows. Checkpointing keeps salts stable across retries.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col(f"{side}_slices"))
    salted_df = materialize(
        df.filter(f"{other_side}_slices > 0").withColumn(f"{side}_slice", salt)
    )
    replicated_df = salted_df.withColumn(
        f"{other_side}_slice", F.expr(f"explode(sequence(0L, {other_side}_slices - 1))")
    )
    return skew.spread(
        replicated_df.drop("left_slices", "right_slices"),
        *join_keys,
        "left_slice",
        "right_slice",
    )
