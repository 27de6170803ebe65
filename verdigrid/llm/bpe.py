"""BPE encoding and decoding. Chunks shared between documents are encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdigrid.llm.arrays import Batches, as_list, sizes_to_offsets, slice_batches
from verdigrid.llm.chunks import (
    PUNCTUATION,
    ChunkEncoder,
    chunk_key,
    split_into_chunks,
    to_arrow_id_lists,
    merge_chunks,
    load_tokenizer,
)
from verdigrid.llm.frames import (
    salted_join,
    row_key,
    split_by_keys,
    checkpoint_rows,
    select_texts,
)

_SLICE_BYTES = 2 << 20
_PROBE_TEXT = "One two\nthree,  four's\t56 \n seven "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need access to the file.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer, or set TOKENIZER_DIR.")
    return Path(folder, name).read_text(encoding="utf-8")


def encode_documents(
    documents: DataFrame, tokenizer: str, chunk_bytes: int = 1024, decoded: bool = False
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` into ``doc_id``, ``ids`` and ``shared_chunks``.

    The token ids are identical to encoding the whole text with the ``tokenizer`` definition,
    without added special tokens, truncation or padding. Tokens must not cross the boundary at the
    whitespace before a word, or between a letter and punctuation. This holds for standard
    byte-level and word-level BPE. If ``decoded`` is set, the same tasks also add the ``decoded``
    column, as :func:`decode_documents` does.

    Texts are split into content-defined chunks averaging ``chunk_bytes``, and chunks are counted
    by hash. A chunk that occurs more than once is encoded by a single task, and its ids are joined
    to the documents that contain it; ``shared_chunks`` counts these chunks. The remaining chunks
    are encoded in place. Finally, the text around each chunk boundary is re-encoded.

    Null or empty texts produce no ids, and long texts are encoded in full. Ties between BPE merges
    go to the leftmost pair. Rows with a null ``doc_id`` and duplicate rows are processed like any
    other row. Empty input produces empty output. Other columns are ignored.
    """
    encoder = _make_validated_encoder(tokenizer)
    decode = _make_decoder(encoder.tokenizer) if decoded else None
    texts = select_texts(documents, row_key())
    occurrences = checkpoint_rows(_extract_chunk_keys(texts, chunk_bytes))
    chunk_counts = occurrences.groupBy("chunk").agg(
        F.count("*").alias("uses"), F.min("row_key").alias("row_key")
    )
    encoded_chunks = _encode_shared_chunks(
        texts, checkpoint_rows(chunk_counts.filter("uses > 1")), encoder, chunk_bytes
    )

    shared_by_row = salted_join(occurrences, encoded_chunks, "chunk", "uses").groupBy(
        "row_key"
    )
    shared_by_row = shared_by_row.agg(
        F.collect_set(F.struct("chunk", "ids")).alias("ready")
    )
    candidates, unmatched = split_by_keys(
        texts, shared_by_row.select("row_key"), exact=False
    )
    joined = candidates.join(shared_by_row.hint("merge"), "row_key", "left")

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            shared_ids = dict(zip(*map(as_list, batch["ready"].flatten().flatten())))
            chunk_lists = split_into_chunks(batch["text"], chunk_bytes)
            ids_by_chunk = {
                chunk: shared_ids.get(chunk_key(chunk)) for chunk in chain(*chunk_lists)
            }
            shared_counts = [
                sum(ids_by_chunk[chunk] is not None for chunk in chunks)
                for chunks in chunk_lists
            ]
            unshared_chunks = [
                chunk for chunk, ids in ids_by_chunk.items() if ids is None
            ]
            ids_by_chunk.update(zip(unshared_chunks, encoder(unshared_chunks)))
            ids = to_arrow_id_lists(
                merge_chunks(chunk_lists, ids_by_chunk, encoder)
            ).cast(pa.list_(pa.int32()))
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "shared_chunks": shared_counts}
            )
            yield result.append_column("decoded", decode(ids)) if decode else result

    all_texts = joined.unionByName(unmatched, allowMissingColumns=True)
    schema = "doc_id bigint, ids array<int>, shared_chunks bigint"
    return all_texts.mapInArrow(
        encode_partition, f"{schema}, decoded string" if decoded else schema
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``decoded`` column.

    Null and empty lists decode to an empty string. Null and unknown token ids are skipped.
    """
    decode = F.arrow_udf(_make_decoder(load_tokenizer(tokenizer)), "string")
    return encoded.withColumn("decoded", decode("ids"))


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token ids to strings.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """
    tokens = pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 2))
    )
    in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = in_vocab[ids.clip(-1, len(tokens) - 1)]
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        if tokenizer.decoder is None:
            rows = pa.LargeListArray.from_arrays(offsets, tokens.take(ids[is_known]))
            return pc.binary_join(rows, " ")
        rows = np.split(ids[is_known], offsets[1:-1])
        return pa.array(
            [tokenizer.decode(row.tolist(), skip_special_tokens=False) for row in rows]
        )

    return decode


def _make_validated_encoder(tokenizer: str) -> ChunkEncoder:
    encoder = ChunkEncoder(tokenizer)
    added_tokens = (
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join(
        [_PROBE_TEXT, *added_tokens, *(f"end{mark}it" for mark in PUNCTUATION)]
    )
    expected_ids = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
    if to_arrow_id_lists(encoder([probe])).to_pylist() != [expected_ids]:
        raise ValueError(
            "This tokenizer does not encode each word independently of the others."
        )
    return encoder


def _extract_chunk_keys(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the ``row_key`` and ``chunk`` hash for each distinct chunk of each row."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            distinct_chunks = [
                dict.fromkeys(chunks)
                for chunks in split_into_chunks(batch["text"], chunk_bytes)
            ]
            yield pa.record_batch(
                {
                    "row_key": np.repeat(
                        batch["row_key"].to_numpy(), list(map(len, distinct_chunks))
                    ),
                    "chunk": pa.array(
                        map(chunk_key, chain(*distinct_chunks)), pa.binary()
                    ),
                }
            )

    return texts.mapInArrow(hash_chunks, "row_key bigint, chunk binary")


def _encode_shared_chunks(
    texts: DataFrame, shared_chunks: DataFrame, encoder: ChunkEncoder, chunk_bytes: int
) -> DataFrame:
    """Encode each shared chunk from its assigned row, returning ``chunk``, ``uses`` and ``ids``."""
    assignments = shared_chunks.groupBy("row_key").agg(
        F.collect_list(F.struct("chunk", "uses")).alias("duty")
    )
    source_texts, _ = split_by_keys(
        texts.drop("doc_id"), shared_chunks.select("row_key"), exact=False
    )

    def encode_assigned_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            chunks = chain(*split_into_chunks(batch["text"], chunk_bytes))
            chunks_by_key = {chunk_key(chunk): chunk for chunk in chunks}
            to_encode = pa.RecordBatch.from_struct_array(batch["duty"].flatten())
            to_encode = to_encode.filter(
                [key in chunks_by_key for key in as_list(to_encode["chunk"])]
            )
            ids = encoder([chunks_by_key[key] for key in as_list(to_encode["chunk"])])
            yield to_encode.append_column("ids", pa.array(ids, pa.binary()))

    assigned_texts = source_texts.dropDuplicates(["row_key"]).join(
        assignments.hint("merge"), "row_key"
    )
    return assigned_texts.mapInArrow(
        encode_assigned_chunks, "chunk binary, uses bigint, ids binary"
    )
