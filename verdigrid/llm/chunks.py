"""Content-defined chunking, chunk encoding, and token repair at chunk boundaries.

Token ids are passed as packed 32-bit integers in bytes, which are cheap to compare, slice and
concatenate.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from verdigrid.llm.arrays import (
    as_list,
    strings_to_buffers,
    sizes_to_offsets,
    mix_bits,
    buffers_to_strings,
)
from verdigrid.llm.merges import LETTERS, MergeTable

_HASH_WINDOW = 32
_INITIAL_MARGIN = 16
_MAX_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 160

# A word starts at whitespace that follows non-whitespace. Tokens never cross this boundary.
_WORD_START = re.compile(r"(?<=\S)[ \t\n\r]")
_LAST_WORD_START = re.compile(r".*\S(?=[ \t\n\r])", re.DOTALL)
# Tokens also never cross from a letter into one of these punctuation marks.
PUNCTUATION = ".,;:!?$%&*#"
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> list[list[str]]:
    """Split each text into content-defined chunks. An empty text produces no chunks.

    A chunk ends where a rolling gear hash of the last 32 bytes falls below a threshold, even in
    the middle of a word. Identical passages are therefore split the same way at any offset.
    """
    data, offsets = strings_to_buffers(texts)
    rolling_hash = (
        mix_bits(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    )
    shift = 1
    while shift < _HASH_WINDOW:
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
        shift *= 2
    cut_points = np.flatnonzero(rolling_hash[:-1] <= 0xFFFFFFFF // mean_bytes) + 1
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    cut_points = cut_points[
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
        >= _HASH_WINDOW
    ]
    cut_points = cut_points[np.diff(cut_points, prepend=0) >= _HASH_WINDOW]
    boundaries = np.union1d(cut_points, offsets)
    chunks = as_list(buffers_to_strings(data, boundaries))
    return [
        chunks[start:end]
        for start, end in pairwise(np.searchsorted(boundaries, offsets))
    ]


def chunk_key(chunk: str) -> bytes:
    """Return a 128-bit hash of the chunk's content."""
    return hashlib.blake2b(chunk.encode(), digest_size=16).digest()


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def to_arrow_id_lists(encodings: Sequence[bytes]) -> pa.LargeListArray:
    """Convert packed token ids to an Arrow list array."""
    offsets = sizes_to_offsets([len(ids) // 4 for ids in encodings])
    return pa.LargeListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encodings), np.int32)
    )


class ChunkEncoder:
    """Encodes text segments independently of each other.

    Each distinct word is encoded once. Plain words use the merge table, and the rest fall back to
    the tokenizer, whose results are cached. The encoder can be serialized and sent to executors.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self._merges = MergeTable(definition, self.tokenizer)
        self._words: dict[str, bytes] = {}
        self._held = 0

    def __call__(self, segments: Sequence[str]) -> list[bytes]:
        data, offsets = strings_to_buffers(pa.array(segments, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_word_starts(data)] = is_boundary[
            _find_punctuation_starts(data)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, boundaries).dictionary_encode()

        distinct_words = words.dictionary
        is_plain = self._merges.is_plain(distinct_words)
        encoded = self._merges.encode(distinct_words.filter(is_plain)), self._look_up(
            distinct_words.filter(~is_plain)
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        id_lists = pa.concat_arrays(encoded).take(positions[words.indices.to_numpy()])
        ids = id_lists.flatten().to_numpy().tobytes()
        byte_offsets = (
            4 * id_lists.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _look_up(self, fallback_words: pa.Array) -> pa.LargeListArray:
        if self._held > _MAX_CACHE_BYTES:
            self._words, self._held = {}, 0
        words = as_list(fallback_words)
        cache = self._words
        for word in words:
            if word not in cache:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                cache[word] = array("i", ids).tobytes()
                self._held += _BYTES_PER_ENTRY + len(word) + 4 * len(ids)
        return to_arrow_id_lists([cache[word] for word in words])


def _find_punctuation_starts(data: np.ndarray) -> np.ndarray:
    is_punctuation = np.zeros(256, bool)
    is_punctuation[list(PUNCTUATION.encode())] = True
    starts = np.flatnonzero(is_punctuation.take(data[2:])) + 2
    prev_byte = data[starts - 1].astype(np.int32)
    prev_char = np.where(
        prev_byte < 0x80, prev_byte, data[starts - 2].astype(np.int32) << 8 | prev_byte
    )
    return starts[
        np.isin(
            prev_char, [int.from_bytes(letter.encode(), "big") for letter in LETTERS]
        )
    ]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
    prev_bytes = data[starts - 2].astype(np.int32) << 8 | data[starts - 1]
    return starts[
        np.isin(data[starts], list(b" \t\n\r"))
        & ~np.isin(prev_bytes, _UNICODE_SPACE_SUFFIXES)
    ]


@dataclass
class _EncodedSpan:
    """Characters ``start`` to ``end`` of a text, with their token ids when encoded in isolation.

    ``last_join`` is the most recently repaired chunk boundary. A window must not start there,
    because it can fall inside a word.
    """

    start: int
    end: int
    ids: bytearray
    last_join: int = -1


def merge_chunks(
    chunk_lists: Sequence[Sequence[str]],
    ids_by_chunk: dict[str, bytes],
    encoder: ChunkEncoder,
) -> list[bytes]:
    """Merge per-chunk token ids into the token ids of each full text.

    Tokens next to a chunk boundary may be wrong, so a window around each boundary is re-encoded.
    The new ids are spliced in once both ends of the window match the chunks exactly: each end is
    at a word start, and the chunk has identical ids between that end and the boundary. Otherwise
    the window is widened, up to the full extent of both spans.
    """
    texts = ["".join(chunks) for chunks in chunk_lists]
    span_lists = []
    for chunks in chunk_lists:
        spans, start = [], 0
        for chunk in chunks:
            spans.append(
                _EncodedSpan(
                    start, start := start + len(chunk), bytearray(ids_by_chunk[chunk])
                )
            )
        span_lists.append(spans)

    margin = _INITIAL_MARGIN
    while unmerged := [
        (text, spans) for text, spans in zip(texts, span_lists) if len(spans) > 1
    ]:
        windows, segments = [], []
        for text, spans in unmerged:
            for left, right in pairwise(spans):
                windows.append(
                    window := _find_boundary_window(text, left, right, margin)
                )
                if window:
                    low, high = window
                    segments += (
                        text[low : left.end],
                        text[left.end : high],
                        text[low:high],
                    )
        windows = iter(windows)
        encoded = iter(encoder(segments))
        for _, spans in unmerged:
            merged = spans[:1]
            for right, window in zip(spans[1:], windows):
                reencoded = window and (next(encoded), next(encoded), next(encoded))
                if not (window and _try_splice(merged[-1], right, *window, *reencoded)):
                    merged.append(right)
            spans[:] = merged
        margin *= 4
    return [bytes(spans[0].ids) if spans else b"" for spans in span_lists]


def _find_boundary_window(
    text: str, left: _EncodedSpan, right: _EncodedSpan, margin: int
) -> tuple[int, int] | None:
    """Return the widest window within ``margin`` of the boundary between two spans, if any.

    Each end of the window must be a word start or the outer end of a span.
    """
    boundary = left.end
    low = left.start
    high = right.end
    if boundary - margin > low:
        if not (match := _WORD_START.search(text, boundary - margin, boundary)):
            return None
        low = match.start()
    if boundary + margin < high:
        if not (match := _LAST_WORD_START.match(text, boundary, boundary + margin)):
            return None
        high = match.end()
    return low, high


def _try_splice(
    left: _EncodedSpan,
    right: _EncodedSpan,
    low: int,
    high: int,
    tail_ids: bytes,
    head_ids: bytes,
    window_ids: bytes,
) -> bool:
    """Merge ``right`` into ``left`` in place if the window matches both. Return True on success."""
    if low == left.start:
        tail_ids = bytes(left.ids)
    elif low == left.last_join or not left.ids.endswith(tail_ids):
        return False
    if high == right.end:
        head_ids = bytes(right.ids)
    elif not right.ids.startswith(head_ids):
        return False
    left.ids[len(left.ids) - len(tail_ids) :] = window_ids + right.ids[len(head_ids) :]
    left.last_join, left.end = left.end, right.end
    return True
