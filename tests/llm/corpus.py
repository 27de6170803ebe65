"""Small synthetic corpora for the tests."""

import random
import zlib

import duckdb
import pyarrow.parquet as pq

from tests.support import create_df

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber eit ach ver tz ö".split(),
    "cc": "да не про ст ко ли ва мы".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key hash size score kept document draw salt bucket node ids row found".split()
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "12 34 !?", "Zoë 🌾 é   İß \0 漢字"]


def generate_text(seed, num_words=60, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(text):
    """Return (id, text) rows that include nulls, a duplicate row and a duplicate id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=9000))
    return [
        *rows,
        (None, text),
        (9100, text),
        (9100, text),
        (9100, generate_text(9100)),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with extra columns whose names collide with internal operator columns."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return create_df(spark, schema, rows).selectExpr("*", *extra_columns)


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def landed(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()
