import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, landed, run_sql
from tests.support import assert_rows_equal
from verdigrid.llm.exact_dedup import find_exact_duplicates, hash_128
from verdigrid.llm.queries import exact_copy_groups
from verdigrid.llm.sql_twins import EXACT_COPY_GROUPS_SQL

LONG_TEXT = "word " * 200_000

# (doc_id, text, expected keep_id, expected group size)
CASES = [
    (5, "ab c", 7, 4),
    (7, "a\tb\x0b\x0cc\r\n", 7, 4),
    (9, " a  b  c", 7, 4),
    (None, "a   b  c", 7, 4),
    (1, "Abc", 1, 1),
    (2, "a bc", 2, 1),
    (11, None, 13, 3),
    (12, "", 13, 3),
    (13, " ", 13, 3),
    (20, "twice", 20, 2),
    (20, "twice", 20, 2),
    (20, "other", 20, 1),
    (31, LONG_TEXT + "a", 30, 2),
    (30, LONG_TEXT + "a", 30, 2),
    (32, LONG_TEXT + "b", 32, 1),
]


def one_bit(content):
    return F.length(content) % 2


@pytest.mark.parametrize("content_hash", [hash_128, one_bit])
def test_groups_are_exact_despite_hash_collisions(spark, as_if_huge, content_hash):
    def compute_digest(text):
        return hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()

    df = documents(spark, [case[:2] for case in CASES])
    assert_rows_equal(
        find_exact_duplicates(df, content_hash=content_hash).drop("row_key"),
        [
            (doc_id, keep_id, size, doc_id == keep_id, compute_digest(text))
            for doc_id, text, keep_id, size in CASES
        ],
    )


def test_keeps_smallest_id_without_preference(spark):
    actual = find_exact_duplicates(
        documents(spark, [(2, "a  b"), (1, "ab")]), prefer=None
    )
    assert_rows_equal(actual.select("doc_id", "keep_id"), [(1, 1), (2, 1)])


def test_query_matches_reference_sql(spark, small_data):
    expected = run_sql(EXACT_COPY_GROUPS_SQL, documents=landed(small_data, "documents"))
    assert_rows_equal(exact_copy_groups(spark, small_data), expected)
