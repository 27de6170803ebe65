"""Tests that the skew-handling code paths match the equivalent direct computations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, month, create_df
from verdigrid.operators import footprints, quantiles, skew
from verdigrid.operators.pairing import salted_join

PROBABILITIES = [0.0, 0.01, 0.5, 0.99, 1.0]
VALUES_SCHEMA = "k string, smooth double, tied double, absent double, weight bigint"


def make_skewed_rows():
    rng = random.Random(1)
    group_sizes = {"hot": 30_000, "warm": 12, "cold": 4, "lone": 1}
    return [
        (
            key,
            rng.lognormvariate(0, 3),
            rng.choice([0.0, 0.0, 0.3, -5.0, None]),
            None,
            weight,
        )
        for key, size in group_sizes.items()
        for weight in rng.choices([1, 1, 2, 7, 100], k=size)
    ]


def expand_by_weight(rows, column_index):
    non_null_rows = [row for row in rows if row[column_index] is not None]
    return np.repeat(
        [row[column_index] for row in non_null_rows], [row[-1] for row in non_null_rows]
    )


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize(
    "task_rows", [9, 5000], ids=["sliced_brackets", "whole_brackets"]
)
def test_exact_quantiles_match_numpy(spark, as_if_huge, monkeypatch, keys, task_rows):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", task_rows)
    rows, groups = make_skewed_rows(), {}
    for row in rows:
        groups.setdefault(row[: len(keys)], []).append(row)

    def numpy_quantiles(group, column_index):
        if all(row[column_index] is None for row in group):
            return None
        return np.quantile(
            expand_by_weight(group, column_index), PROBABILITIES
        ).tolist()

    actual_df = quantiles.compute_exact_quantiles(
        create_df(spark, VALUES_SCHEMA, rows),
        keys,
        ["smooth", "tied", "absent"],
        PROBABILITIES,
        "weight",
    )
    expected = [
        (*key, len(group), numpy_quantiles(group, 1), numpy_quantiles(group, 2), None)
        for key, group in groups.items()
    ]
    assert_rows_equal(actual_df, expected)


def test_weighted_sketch_stays_within_rank_error(spark):
    rows = make_skewed_rows()
    values_df = quantiles.unpivot_values(
        create_df(spark, VALUES_SCHEMA, rows), [], ["smooth"], F.col("weight")
    )
    sketch_pdf = quantiles.build_rank_sketch(values_df, ["variable"]).toPandas()
    sorted_values = np.sort(expand_by_weight(rows, 1))
    assert set(sketch_pdf["total"]) == {len(sorted_values)}
    true_rank = np.searchsorted(sorted_values, sketch_pdf["value"], side="right")
    assert np.abs(true_rank - sketch_pdf["rank"]).max() <= quantiles.RANK_ERROR * len(
        sorted_values
    )


def test_group_aggregates_match_window_aggregates(spark, as_if_huge):
    df = create_df(spark, "k int, x int", [(min(n // 4, 2), n) for n in range(60)])
    aggregates = {"size": F.count("*"), "total": F.sum("x")}
    window_columns = {
        name: agg.over(Window.partitionBy("k")) for name, agg in aggregates.items()
    }
    assert_rows_equal(
        skew.with_group_aggregates(df, ["k"], aggregates),
        df.withColumns(window_columns),
    )


@pytest.mark.parametrize("how", ["inner", "full"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    row_counts = {
        "both": (25, 17),
        "left": (30, 0),
        "right": (0, 30),
        "lopsided": (1, 40),
        None: (9, 9),
    }
    row_counts |= {"plain": (1, 2), "lone": (1, 0)}
    left_df, right_df = (
        create_df(
            spark,
            schema,
            [(key, n % 3) for key in row_counts for n in range(row_counts[key][side])],
        )
        for side, schema in enumerate(["k string, a int", "k string, b int"])
    )
    joined_df = salted_join(left_df, right_df, ["k"], keep_unmatched=how == "full")
    assert_rows_equal(joined_df, left_df.join(right_df, "k", how))


def test_join_on_shared_footprint_is_spread_across_partitions(spark):
    schema = "area_id bigint, west double, start_date date, end_date date, cloud_cover_max double"
    areas_df = create_df(
        spark, schema, [(n, 0.0, month(0), month(1), 20.0) for n in range(1500)]
    )
    sums_df = spark.range(0, 1500, numPartitions=1).selectExpr(
        "0L AS footprint", "DATE '2015-01-09' AS sensed_at", "0D AS cloud_pct"
    )
    joined_df = footprints._FootprintIndex(areas_df, ["west"]).for_each_area(sums_df)
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 1500 * 1500
        and partition_sizes.max() < partition_sizes.sum() / 2
    )


def test_only_skewed_inputs_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 1000 * cores, numPartitions=cores)
    assert skew.repartition_if_skewed(balanced_df, "id") is balanced_df

    skewed_df = balanced_df.union(spark.range(0, 9000 * cores, numPartitions=1))
    partition_sizes = (
        skew.repartition_if_skewed(skewed_df, "id")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].sum() == 10_000 * cores
    assert partition_sizes["count"].max() <= 20_000


def test_batches_are_deduplicated_without_shuffle(spark):
    df = spark.range(0, 6000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS k", "'a' AS v"
    )
    assert_rows_equal(
        skew.deduplicate_within_batches(df), [(None, "a"), (1, "a"), (2, "a")] * 2
    )
