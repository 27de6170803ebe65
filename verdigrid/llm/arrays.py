"""Executor-side NumPy and Arrow helpers for batch slicing, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterable[tuple[int, int]]:
    """Return index ranges whose total size, excluding the last item, is at most ``max_size``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 4096,
) -> Batches:
    """Split batches at row boundaries to keep task working memory independent of batch size."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), max_bytes // max_rows
        )
        for start, end in split_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a non-empty batch sorted by numeric ``keys``."""
    values = np.stack([batch[key].to_numpy() for key in keys])
    return np.flatnonzero(
        np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    )


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch sorted input so that no group spans two batches. Group sizes must be bounded."""
    buffered = None
    for batch in batches:
        if batch.num_rows:
            buffered = (
                batch if buffered is None else pa.concat_batches([buffered, batch])
            )
            if last_group_start := int(find_group_starts(buffered, keys)[-1]):
                yield buffered.slice(0, last_group_start)
                buffered = buffered.slice(last_group_start)
    if buffered is not None:
        yield buffered


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from data and offsets. Inverse of :func:`strings_to_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each output bit depends on all 64 input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each ``data[start:end]``."""
    powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[len(data) - starts]
    return mix_bits(aligned * np.uint64(pow(_HASH_BASE, -len(data), 1 << 64)))


def prefix_hashes(
    strings: pa.Array, lengths: Sequence[int | None] = (None,)
) -> np.ndarray:
    """Hash each string's prefixes, with one row per byte length (``None`` for the full string)."""
    data, offsets = strings_to_buffers(strings)
    max_lengths = np.array(
        [len(data) if length is None else length for length in lengths]
    )
    starts = offsets[:-1]
    return span_hashes(
        data, starts, np.minimum(offsets[1:], starts + max_lengths[:, None])
    )
