"""Queries that run each corpus operator with default settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigrid.llm.bpe import encode_documents, read_tokenizer
from verdigrid.llm.exact_dedup import find_exact_duplicates
from verdigrid.llm.frames import split_by_keys
from verdigrid.llm.jaccard_join import find_near_duplicates
from verdigrid.llm.language_id import fit_language_classifier, identify_languages
from verdigrid.llm.language_model import score_documents, train_language_model
from verdigrid.llm.main_text import extract_main_text, fit_block_labeller
from verdigrid.llm.mixing import plan_curriculum, build_ramped_schedules, word_count
from verdigrid.llm.neighbours import build_index, search_index
from verdigrid.llm.tables import in_fold, read_corpus_table
from verdigrid.llm.toxicity import (
    fit_toxicity_classifier,
    score_toxicity,
    estimate_toxic_prior,
)
from verdigrid.workspace import materialize

TOKENIZER = "word_bpe_49k.json"


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs."""
    tokens = tokenize_with_digests(read_corpus_table(spark, data_dir, "documents"))
    return tokens.drop("ids")


def tokenize_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, ``ids``, and SHA-256 of the ids and the decoded text."""
    return encode_documents(documents, read_tokenizer(TOKENIZER), decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "shared_chunks",
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on a 90% split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find five nearest neighbours for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.filter("vec_id % 50 = 0"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_block_labeller(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on a 75% split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin mean weights of 1, 2 and 3, sorted by first position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes, build_ramped_schedules(doc_sizes), size=F.col("size")
    )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the positive labels in an 80% split.

    Negative labels are used only to estimate the class prior.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    unlabelled = documents.select("doc_id", "text").filter(~held_out)
    prior = estimate_toxic_prior(unlabelled, labels)
    toxic, _ = split_by_keys(
        unlabelled, labels.filter("toxic = 1").select("doc_id").dropna()
    )
    scores = score_toxicity(
        documents, fit_toxicity_classifier(toxic, unlabelled, prior)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
