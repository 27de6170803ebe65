"""Corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.operators.skew import repartition_if_skewed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Tables whose rows are expensive to process, mapped to their key columns.
_TEXT_TABLES = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning text tables with too few splits to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_skewed(df, _TEXT_TABLES[name]) if name in _TEXT_TABLES else df


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
