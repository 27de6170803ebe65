"""Pipeline from raw documents to a tokenized training mix. Part of :mod:`verdigrid.llm`.

Every stage takes ``(spark, docs, data_dir)`` and processes all rows of ``docs``, which has at least
``doc_id``, ``text``, ``lang`` and ``source``. All stages but the last return rows of ``docs`` with
every input column preserved, regardless of its name. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdigrid.llm.exact_dedup import drop_exact_duplicates
from verdigrid.llm.jaccard_join import drop_near_duplicates
from verdigrid.llm.language_id import fit_language_classifier, filter_by_language
from verdigrid.llm.mixing import (
    plan_curriculum,
    build_ramped_schedules,
    build_training_order,
)
from verdigrid.llm.queries import tokenize_with_digests
from verdigrid.llm.tables import read_corpus_table
from verdigrid.workspace import resolve_output_dir


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified but excluded from training; if no row is labelled, all texts containing a letter are
    kept. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_classifier(docs))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by word 5-gram Jaccard similarity >= 0.8.

    Texts without words form one cluster, and null ids sort last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in curriculum order, one row per time sampled (at most three each).

    A null source is treated as a separate source. Texts without words are dropped. Duplicate rows
    count as separate documents.
    """
    return build_training_order(
        plan_curriculum(docs, build_ramped_schedules(docs))
    ).select("document.*")


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids (empty for null text) and digests for every row, including duplicates."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", language_stage),
    ("exact_dedup", exact_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("mixing", mixing_stage),
    ("bpe", encoding_stage),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage writes Parquet to a new directory named after it under ``out_dir`` (by default
    inside ``spark.checkpoint.dir``), which is read back as the input of the next stage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
