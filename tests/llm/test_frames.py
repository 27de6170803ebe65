import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from verdigrid.llm import frames
from verdigrid.llm.frames import bounded_sample, salted_join, split_by_keys


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    def take_sample(num_partitions):
        df = spark.range(0, 5000, numPartitions=num_partitions).selectExpr(
            "id", "id < 7 AS rare"
        )
        return bounded_sample(df, 50, per="rare")

    assert_rows_equal(sample_df := take_sample(2), take_sample(5))
    assert_rows_equal(sample_df.groupBy("rare").count(), [(True, 7), (False, 50)])


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(40_000).selectExpr("id % 400 AS id", "id % 400 < 7 AS rare")
    sample_df = bounded_sample(df, 50, per="rare")
    assert_rows_equal(sample_df.groupBy("rare").count(), [(True, 7), (False, 50)])
    assert_rows_equal(sample_df, bounded_sample(df.distinct(), 50, per="rare"))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(600).selectExpr("id", "least(id, 100) AS key")
    key_counts = df.filter("key > 0").groupBy("key").count()
    joined_df = salted_join(df, key_counts, "key", "count", "left")
    assert_rows_equal(joined_df, df.join(key_counts, "key", "left"))
    partition_counts = (
        joined_df.filter("key = 100").groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 200


def make_rows_and_keys(spark):
    """Return rows with a bigint key and lookup keys of the narrower int type, one of them null."""
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    return df, df.filter("id % 10 = 0").selectExpr("int(key) AS key")


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_split_by_many_keys_is_exact_regardless_of_filter_saturation(
    spark, as_if_huge, monkeypatch, max_blocks
):
    monkeypatch.setattr(frames, "_MAX_BLOCKS", max_blocks)
    df, keys_df = make_rows_and_keys(spark)
    matched_df, unmatched_df = split_by_keys(df, keys_df)
    assert_rows_equal(matched_df, df.filter("id % 10 = 0"))
    assert_rows_equal(unmatched_df, df.filter("id % 10 > 0"))


def test_approximate_split_has_no_shuffle_no_false_negatives_and_few_false_positives(
    spark, as_if_huge
):
    df, keys_df = make_rows_and_keys(spark)
    candidates_df, unmatched_df = split_by_keys(df, keys_df, exact=False)
    assert_rows_equal(candidates_df.unionByName(unmatched_df), df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() < 2000 + 0.01 * 18_000
    for split_df in (candidates_df, unmatched_df):
        assert (
            "hashpartitioning"
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )
