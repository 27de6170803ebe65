"""DataFrame helpers shared by the corpus operators, including sampling and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.operators import skew
from verdigrid.workspace import materialize_with_metrics

MAX_STRATA = 1000

# The Bloom filter uses blocks of eight 64-bit words, so it takes at most 32 MB. Its false positive
# rate is about 1 in 300 for up to 20 million keys, rising to 1 in 6 at 50 million.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 40
_MAX_BLOCKS = 500_000


def clean_text(column: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def row_key() -> Column:
    """Return a non-null fingerprint of a document's id and text. Identical rows share a key."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), clean_text()).alias("row_key")


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), clean_text(), *extra_columns
    )


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by id, nulls last, with ``row_key`` breaking ties."""
    return [F.isnull("doc_id").alias("no_id"), F.col("doc_id"), F.col("row_key")]


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the named aggregates and a ``rows`` count.

    Aggregated results are often far smaller than the corpus that determined the partition count,
    so the result is coalesced to suit its row count or the number of cores, whichever needs more
    partitions.
    """
    df, metrics = materialize_with_metrics(df, F.count("*").alias("rows"), *aggregates)
    metrics["rows"] = metrics["rows"] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.coalesce(max(parallelism, metrics["rows"] // skew.HEAVY_GROUP_ROWS)),
        metrics,
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_with_metrics`, but return only the DataFrame."""
    return checkpoint_with_metrics(df)[0]


def bounded_sample(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample up to ``size`` distinct rows, overall or per value of the non-null column ``per``.

    The rows with the smallest hashes are selected, so the sample is independent of partitioning
    and of duplicate rows. A pre-filter limits the full rows that are shuffled to slightly more
    than the sample size, and only their hashes are aggregated. The result is checkpointed, and its
    ``draw`` column provides a deterministic random order.
    """
    stratum = F.col(per) if per else F.lit(0)
    hashed = df.withColumn("draw", F.xxhash64(*df.columns))
    counts = hashed.groupBy(stratum.alias("stratum")).agg(F.count_distinct("draw"))
    counts = counts.limit(MAX_STRATA + 1).collect()
    if len(counts) > MAX_STRATA:
        raise ValueError(f"{per} has more than {MAX_STRATA} different values.")
    if not counts:
        return hashed

    def lookup_by_stratum(pairs: Iterable[tuple]) -> Column:
        return F.create_map(*map(F.lit, chain(*pairs)))[stratum]

    oversample_size = size + 6 * math.sqrt(size)
    fraction = lookup_by_stratum(
        (key, oversample_size / count) for key, count in counts
    )
    candidates = checkpoint_rows(
        hashed.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).distinct()
    )
    smallest_hashes = F.slice(F.sort_array(F.collect_list("draw")), 1, size)
    thresholds = (
        candidates.groupBy(stratum.alias("stratum"))
        .agg(F.array_max(smallest_hashes))
        .collect()
    )
    return (
        candidates.filter(F.col("draw") <= lookup_by_stratum(thresholds))
        if thresholds
        else candidates
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not, using null-safe equality.

    ``keys`` should be narrow. If it is small enough to broadcast, the wide rows of ``df`` are not
    shuffled. Otherwise a Bloom filter of the keys is broadcast, and only the rows that pass it are
    shuffled for an exact check. With ``exact=False`` that check is skipped and false positives
    count as matches, which suits callers that join on the keys afterwards anyway.
    """
    key_columns = keys.columns
    keys, metrics = checkpoint_with_metrics(
        keys.distinct().toDF(*(f"wanted_{name}" for name in key_columns))
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in key_columns
    ]
    if metrics["rows"] <= skew.BROADCAST_ROWS:
        return _split_by_join(df, F.broadcast(keys), join_conditions)

    num_blocks = min(math.ceil(metrics["rows"] / _KEYS_PER_BLOCK), _MAX_BLOCKS)
    # Cast the keys to the types in df, since equal numbers of different widths hash differently.
    cast_keys = [
        F.col(f"wanted_{name}").try_cast(df.schema[name].dataType)
        for name in key_columns
    ]
    bloom_filter = _build_bloom_filter(keys, cast_keys, num_blocks)
    candidates, unmatched = _split_by_join(
        df, F.broadcast(bloom_filter), _bloom_match_conditions(key_columns, num_blocks)
    )
    if not exact:
        return candidates, unmatched
    matched, false_positives = _split_by_join(
        candidates, keys.hint("merge"), join_conditions
    )
    return matched, unmatched.unionByName(false_positives)


def _split_by_join(
    df: DataFrame, other: DataFrame, on: list[Column]
) -> tuple[DataFrame, DataFrame]:
    return df.join(other, on, "left_semi"), df.join(other, on, "left_anti")


def _bloom_position(
    key: Sequence[Column | str], num_blocks: int
) -> tuple[Column, list[Column]]:
    """Return a key's Bloom filter block index and a single-bit mask for each word of the block."""
    key_hash = F.xxhash64(F.lit("bits"), *key)
    bit_positions = (
        F.shiftright(key_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    one = F.lit(1).cast("bigint")
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return F.pmod(F.xxhash64(F.lit("block"), *key), num_blocks), masks


def _build_bloom_filter(
    keys: DataFrame, key: Sequence[Column], num_blocks: int
) -> DataFrame:
    block, masks = _bloom_position(key, num_blocks)
    words = F.array(*map(F.bit_or, masks)).alias("filter_words")
    return checkpoint_rows(keys.groupBy(block.alias("filter_block")).agg(words))


def _bloom_match_conditions(key: Sequence[str], num_blocks: int) -> list[Column]:
    block, masks = _bloom_position(key, num_blocks)
    bit_checks = (
        F.get("filter_words", word).bitwiseAND(mask) != 0
        for word, mask in enumerate(masks)
    )
    return [block == F.col("filter_block"), *bit_checks]


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    how: str = "inner",
    narrow: bool = False,
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key``, salting hot keys to handle skew.

    ``groups`` has one row per key, and its ``size`` column holds that key's row count in ``df``.
    If a group is too large for one task, its row is replicated across several salts and the
    matching rows of ``df`` are distributed among them. Set ``narrow`` when ``groups`` has only a
    few numeric columns, so that it is broadcast if its row count is small enough.
    """
    groups, metrics = checkpoint_with_metrics(groups, F.max(size).alias("largest"))
    if narrow and metrics["rows"] <= skew.BROADCAST_ROWS:
        return df.join(F.broadcast(groups), key, how)
    if skew.fits_in_one_task(metrics["largest"] or 0):
        return df.join(groups.hint("merge"), key, how)
    num_salts = F.ceil(F.col(size) / skew.HEAVY_GROUP_ROWS)
    hot_keys = skew.materialize_for_join(
        groups.select(key, num_salts.alias("salts")).filter("salts > 1")
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(row_hash, F.coalesce("salts", F.lit(1)))
    )
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop(
        "salt", "salts"
    )


def drop_group_duplicates(documents: DataFrame, group_members: DataFrame) -> DataFrame:
    """Drop the documents in ``group_members`` that are not marked ``kept``, preserving all columns.

    ``group_members`` has ``doc_id``, ``row_key`` and ``kept`` for each document in a group of two
    or more. If a kept row occurs more than once, only one copy is retained.
    """
    group_members = checkpoint_rows(group_members.select("doc_id", "row_key", "kept"))
    join_keys = ["doc_id", "row_key"]
    keyed_documents = documents.select(
        "doc_id", row_key(), F.struct("*").alias("document")
    )
    _, singletons = split_by_keys(keyed_documents, group_members.select(*join_keys))
    canonical, _ = split_by_keys(
        keyed_documents, group_members.filter("kept").select(*join_keys)
    )
    return singletons.unionByName(canonical.dropDuplicates(join_keys)).select(
        "document.*"
    )
