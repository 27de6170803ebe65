"""Tests for the toxicity classifier. The insults used here are made-up words."""

import random

import numpy as np
import pytest

from tests.conftest import sample_tables
from tests.llm.corpus import (
    documents,
    get_fold,
    landed,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from verdigrid.llm.learning import sigmoid
from verdigrid.llm.queries import toxicity_scores
from verdigrid.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_classifier,
    minimise_non_negative_risk,
    score_toxicity,
)


def generate_toxic_text(seed):
    insults = random.Random(seed).sample(
        ["Blorf!", "snagwits", "snagwitted", "GRUX,"], 2
    )
    return f"{generate_text(seed, 20)} {' '.join(insults)} {generate_text(-seed, 20)}"


def test_learns_toxicity_from_positive_and_unlabelled_examples(spark):
    positive_rows = [(n, generate_toxic_text(n)) for n in range(60)] + [
        (None, generate_toxic_text(1))
    ]
    unlabelled_rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 42))
        for n in range(100, 600)
    ]
    train_dfs = documents(spark, positive_rows), documents(
        spark, [*unlabelled_rows, (None, None)]
    )
    classifier = fit_toxicity_classifier(*train_dfs, prior=0.2)

    toxic_rows = [
        (1, generate_toxic_text(700)),
        (2, f"{generate_text(2, 50_000)} blorf grux"),
        (3, "you snagwitty grux"),
    ]
    clean_rows = [(4, generate_text(4, 50_000)), *make_edge_case_rows(generate_text(5))]
    scores_df = score_toxicity(documents(spark, toxic_rows + clean_rows), classifier)
    expected = [(row[0], row in toxic_rows) for row in toxic_rows + clean_rows]
    assert_rows_equal(scores_df.selectExpr("doc_id", "score >= 0.5"), expected)


def test_scores_equal_prior_without_positive_examples(spark):
    df = documents(spark, [(1, "some words"), (2, None)])
    classifier = fit_toxicity_classifier(df.limit(0), df, prior=0.25)
    assert_rows_equal(score_toxicity(df, classifier), [(1, 0.25), (2, 0.25)])


def test_overfitting_cannot_make_estimated_risk_negative():
    # Each positive has a unique feature, so overfitting would drive the uncorrected risk to -0.3.
    positive = np.eye(40)
    unlabelled = np.zeros((400, 40))
    weights, bias = minimise_non_negative_risk(
        positive, unlabelled, 0.3, ToxicitySettings()
    )
    mean_scores = [
        sigmoid(features @ weights + bias).mean() for features in (unlabelled, positive)
    ]
    assert mean_scores[0] - 0.3 * mean_scores[1] > -0.02


def test_rejects_out_of_range_prior(spark):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_classifier(documents(spark, []), documents(spark, []), prior=1.5)


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = sample_tables("sf0.1")
    actual = toxicity_scores(spark, data_dir).toPandas()
    assert len(actual) == landed(data_dir, "documents").num_rows
    assert actual.held_out.tolist() == [
        get_fold(doc_id, 5) == 0 for doc_id in actual.doc_id
    ]
    test_set = actual[actual.held_out].merge(landed(data_dir, "labels").to_pandas())
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.85
    assert test_set.predicted[test_set.toxic == 0].mean() <= 0.01


@pytest.mark.parametrize("toxic", [0, 1])
def test_heavily_duplicated_text_does_not_change_scores(spark, tmp_path, toxic):
    rows = [
        (n, generate_toxic_text(n), 1) if n % 5 == 0 else (n, generate_text(n, 42), 0)
        for n in range(400)
    ]
    original_row = next(row for row in rows if row[2] == toxic and get_fold(row[0], 5))
    duplicates = [(n, *original_row[1:]) for n in range(400, 600)]

    def compute_scores(name, input_rows):
        df = documents(spark, input_rows, "doc_id bigint, text string, toxic int")
        df.drop("toxic").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        df.select("doc_id", "toxic").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return toxicity_scores(spark, f"{tmp_path}/{name}").where("doc_id < 400")

    assert_rows_equal(
        compute_scores("copied", rows + duplicates), compute_scores("plain", rows)
    )
