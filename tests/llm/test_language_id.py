import math
import random
import string

import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, documents, get_fold, landed, generate_text
from tests.support import assert_rows_equal
from verdigrid.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_by_language,
    compute_spectra,
)
from verdigrid.llm.queries import document_languages

SCHEMA = "doc_id bigint, text string, lang string"


def test_spectra_dot_product_equals_blended_presence_kernel():
    texts = ["Banana band", "a bandana"]
    left_ngrams, right_ngrams = (
        {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}
        for padded in (f" {text.lower()} " for text in texts)
    )
    spectra = compute_spectra(pa.array(texts))
    kernel = len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )
    assert spectra[0] @ spectra[1] == pytest.approx(kernel)


def test_long_unrelated_texts_remain_dissimilar():
    # Random texts over disjoint alphabets, so the only shared n-gram is the padding space.
    alphabets = string.ascii_lowercase, string.digits + string.punctuation
    texts = [
        "".join(random.Random(0).choices(alphabet, k=100_000)) for alphabet in alphabets
    ]
    ngram_counts = [
        len(
            {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}
        )
        for padded in (f" {text} " for text in texts)
    ]
    spectra = compute_spectra(pa.array(texts))
    assert spectra[0] @ spectra[1] == pytest.approx(
        1 / math.sqrt(math.prod(ngram_counts))
    )


def test_classifies_short_long_and_edge_case_texts(spark):
    train_rows = [
        (n, generate_text(n, 50, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    train_rows += [
        (None, None, "zz"),
        (91, "123", "zz"),
        (92, generate_text(92), None),
        train_rows[0],
    ]
    classifier = fit_language_classifier(
        documents(spark, train_rows, SCHEMA), 20, landmarks=60
    )
    assert classifier.languages == tuple(SYLLABLES)

    cases = [
        (n, generate_text(n + 100, 4, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    cases += [
        (
            20,
            f"{generate_text(1, 3)} {'1 ' * 200_000}{generate_text(2, 500, 'cc').upper()}",
            "cc",
        ),
        cases[0],
    ]
    cases += [(None, text, "und") for text in (None, "", " \n", "12 + 3 🌾")]
    df = documents(spark, [case[:2] for case in cases])
    actual = identify_languages(df, classifier).collect()
    assert_rows_equal([row[:2] for row in actual], [case[::2] for case in cases])
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    filtered_df = filter_by_language(df, classifier, languages=["bb"])
    assert_rows_equal(filtered_df, df.where("doc_id IN (1, 4, 7)"))


def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    df = documents(spark, [(1, "some words", None), (2, "42", None)], SCHEMA)
    classifier = fit_language_classifier(df)
    assert_rows_equal(
        identify_languages(df, classifier), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(filter_by_language(df, classifier).select("doc_id"), [(1,)])


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    actual = document_languages(spark, small_data).toPandas()
    actual = actual.merge(
        landed(small_data, "documents").to_pandas(), on="doc_id", how="outer"
    )
    assert actual.held_out.tolist() == [
        get_fold(doc_id, 4) == 2 for doc_id in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() >= 0.99
