import hashlib
import math

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal, table_to_rows, create_df
from verdigrid.llm import queries
from verdigrid.llm.bpe import read_tokenizer
from verdigrid.llm.chunks import load_tokenizer
from verdigrid.llm.tables import SCHEMAS


def test_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100, lang), lang, "big")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean += [
        (None, generate_text(30, 100), None, None),
        (31, generate_text(31, 100), "aa", "small"),
    ]
    no_letters = [
        (40, None, "aa", "big"),
        (41, "", None, None),
        (42, "1 2 3", "aa", "big"),
    ]
    exact_duplicates = [
        clean[0],
        (50, clean[1][1], "bb", "big"),
        (51, clean[2][1].replace(" ", "", 3)),
    ]
    near_duplicates = [(60, f"{clean[3][1]} ung", "bb", "small")]
    docs = documents(
        spark,
        clean + no_letters + exact_duplicates + near_duplicates,
        SCHEMAS["documents"],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def read_stage_output(stage):
        df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert df.dtypes == docs.dtypes
        return df

    expected_by_stage = {
        "language_id": clean + exact_duplicates + near_duplicates,
        "exact_dedup": clean + near_duplicates,
        "near_dedup": clean,
    }
    for stage, rows in expected_by_stage.items():
        assert_rows_equal(
            read_stage_output(stage), documents(spark, rows, SCHEMAS["documents"])
        )
    mix_df = read_stage_output("mixing")
    assert_rows_equal(
        mix_df.groupBy("source").count(), [("big", 16), ("small", 3), (None, 3)]
    )
    tokenizer = load_tokenizer(read_tokenizer(queries.TOKENIZER))
    expected_tokens = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text, *_ in table_to_rows(mix_df)
    ]
    assert_rows_equal(result.select("doc_id", "ids"), expected_tokens)


@pytest.fixture(
    scope="module", params=[[], [(0,)]], ids=["no_rows", "one_row_of_nulls"]
)
def bare_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("bare")
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, request.param).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), len(request.param)


# Expected leading column values per query for an input row with id 0 and all other columns null.
EMPTY_SHA256 = hashlib.sha256().hexdigest()
