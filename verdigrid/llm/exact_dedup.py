"""Exact deduplication in Spark SQL, using a 128-bit content hash and byte-for-byte verification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.frames import (
    id_sort_fields,
    salted_join,
    drop_group_duplicates,
    row_key,
    split_by_keys,
    select_texts,
)
from verdigrid.workspace import materialize, materialize_with_metrics

TextTransform = Callable[[Column], Column]

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def hash_128(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: TextTransform = without_white_space,
    prefer: TextTransform | None = F.length,
    content_hash: TextTransform = hash_128,
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into exact duplicates, and pick one to keep per group.

    Texts are duplicates if they are byte-identical after ``normalise``. The row with the largest
    ``prefer`` value is kept. On a tie, or with ``prefer=None``, the smallest ``doc_id`` is kept.
    Rows are grouped by ``content_hash``. Only texts that share a hash are re-read and compared,
    and hash collisions are split into one group per distinct content.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``row_key`` (a fingerprint of id and text).

    Null text is treated as an empty string, and texts of any length are compared in full. Null
    ids sort last. Identical rows each count towards ``group_size`` and get the same result. Empty
    input produces empty output. Other columns are ignored.
    """
    text = F.col("text")
    priority = prefer(text) if prefer else F.lit(0)
    contents = select_texts(documents, row_key()).select(
        "doc_id",
        "row_key",
        F.struct((-priority).alias("demerit"), *id_sort_fields()).alias("standing"),
        normalise(text).alias("content"),
    )
    contents = contents.select(
        "*",
        content_hash(F.col("content")).alias("hash"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    hashed = materialize(contents.drop("content"))

    duplicate_groups = (
        hashed.groupBy("hash").agg(*_group_aggregates()).filter("group_size > 1")
    )
    annotated = materialize(
        salted_join(hashed, duplicate_groups, "hash", "group_size", "left")
    )
    duplicate_keys = annotated.filter("group_size > 1").select("row_key")
    candidates, _ = split_by_keys(contents, duplicate_keys, exact=False)
    annotated = _resolve_hash_collisions(annotated, candidates)

    canonical = F.coalesce("keeper", "standing")
    return annotated.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical == F.col("standing")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, **options: TextTransform | None
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_exact_duplicates`."""
    return drop_group_duplicates(
        documents, find_exact_duplicates(documents, **options).filter("group_size > 1")
    )


def _group_aggregates() -> list[Column]:
    return [F.count("*").alias("group_size"), F.min("standing").alias("keeper")]


def _resolve_hash_collisions(annotated: DataFrame, candidates: DataFrame) -> DataFrame:
    """Detect hash collisions by comparing content, and regroup the affected rows by content.

    Each task shuffles a given content only once, however many duplicates of it the task reads.
    """
    content_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    colliding_hashes, metrics = materialize_with_metrics(
        content_counts.filter("count > 1").select("hash"), F.count("*").alias("hashes")
    )
    if not metrics["hashes"]:
        return annotated
    _, unaffected_rows = split_by_keys(annotated, colliding_hashes)
    colliding_rows, _ = split_by_keys(candidates, colliding_hashes)
    groups = colliding_rows.groupBy("content").agg(*_group_aggregates())
    return unaffected_rows.unionByName(
        salted_join(colliding_rows, groups, "content", "group_size").drop("content")
    )
