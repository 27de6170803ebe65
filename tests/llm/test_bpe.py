import hashlib
import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, landed, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from verdigrid.llm.bpe import decode_documents, encode_documents, read_tokenizer
from verdigrid.llm.chunks import (
    ChunkEncoder,
    split_into_chunks,
    merge_chunks,
    load_tokenizer,
)
from verdigrid.llm.queries import TOKENIZER, token_digests

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

TEXT_FRAGMENTS = [
    *" \n\t\r'!1éΣİ漢🌾  ́\x1c",
    "  ",
    "'ll",
    "the",
    "a" * 70,
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, BYTE_LEVEL_TOKENIZER])
def encode(request):
    return ChunkEncoder(read_tokenizer(request.param))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join),
    st.sets(st.integers(1, 200)),
)
def test_merged_chunks_match_full_text_encoding_for_any_split(
    encode, text, split_points
):
    boundaries = sorted(
        {0, len(text), *(offset for offset in split_points if offset < len(text))}
    )
    chunks = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    (ids,) = merge_chunks([chunks], dict(zip(chunks, encode(chunks))), encode)
    expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, np.int32).tolist() == expected


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000, "cc")
    texts = [passage, f"{generate_text(2, 33)} {passage} {generate_text(3)}", ""]
    standalone, embedded, empty = chunked = split_into_chunks(pa.array(texts), 256)
    assert ["".join(chunks) for chunks in chunked] == texts
    assert empty == [] and len(standalone) > 20
    assert set(standalone[2:-1]) <= set(embedded)


def test_documents_share_chunks_and_round_trip(spark, as_if_huge):
    passage = generate_text(1, 600, "bb")
    rows = [
        (n, f"{generate_text(n)} {passage}\n{generate_text(-n)}") for n in range(1, 15)
    ]
    rows += [
        (20, generate_text(20, 30_000, "cc")),
        (21, generate_text(21, 900).replace(" ", "")),
        *make_edge_case_rows("hi"),
    ]
    tokenizer_json = read_tokenizer(BYTE_LEVEL_TOKENIZER)
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_json, chunk_bytes=128
    )
    actual = decode_documents(encoded_df, tokenizer_json).collect()

    tokenizer = load_tokenizer(tokenizer_json)
    assert_rows_equal(
        [(row.doc_id, row.decoded, row.ids) for row in actual],
        [
            (doc_id, text or "", tokenizer.encode(text or "").ids)
            for doc_id, text in rows
        ],
    )
    chunked = split_into_chunks(pa.array([text or "" for _, text in rows]), 128)
    other_chunks = set(chain(*chunked[1:]))
    shared_counts = {row.doc_id: row.shared_chunks for row in actual}
    assert shared_counts[1] == sum(chunk in other_chunks for chunk in chunked[0]) > 10
    assert shared_counts[20] == 0


def test_rejects_tokenizer_that_does_not_encode_words_independently(spark):
    tokenizer_config = json.loads(read_tokenizer(BYTE_LEVEL_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        encode_documents(documents(spark, []), json.dumps(tokenizer_config))


def test_query_matches_tokenizers_library(spark, tiny_data):
    tokenizer = load_tokenizer(read_tokenizer(TOKENIZER))
    expected = []
    for row in landed(tiny_data, "documents").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(token_digests(spark, tiny_data).drop("shared_chunks"), expected)
