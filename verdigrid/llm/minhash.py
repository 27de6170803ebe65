"""MinHash signatures, Bayesian pruning of candidate pairs per tile, and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdigrid.llm.arrays import (
    strings_to_buffers,
    find_group_starts,
    sizes_to_offsets,
    prefix_hashes,
    concat_ranges,
    split_by_size,
    mix_bits,
    split_words,
)

TILE_KEYS = ("bucket", "low_block", "high_block")
"""Key columns of a tile: a pair of blocks from one LSH bucket, or a block paired with itself."""

BAND_BITS = 8
"""Number of low bits in a bucket id that store the band index."""

Pairs = tuple[np.ndarray, np.ndarray]

_PAIR_BATCH_SIZE = 1 << 17
_SHINGLE_BATCH_SIZE = 1 << 20
# Signatures keep one byte per MinHash value, so unrelated values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and the LSH and pruning parameters that control false negatives.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6, and
    is pruned with a lower probability still. Both fall steeply as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_look: int = 32
    """Number of additional MinHash values compared between posterior checks."""
    tolerance: float = 1e-7
    """A pair is pruned once its posterior probability of meeting the threshold falls below this."""
    block_texts: int = 256
    block_bytes: int = 4 << 20
    """Larger buckets are split into blocks of about these sizes. This does not affect results."""

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.bands <= 1 << BAND_BITS:
            raise ValueError("The threshold must be in (0, 1], with at most 256 bands.")

    @property
    def values(self) -> int:
        """Number of MinHash values in a signature."""
        return self.bands * self.band_values


def compute_signatures(texts: pa.Array, settings: JaccardSettings) -> np.ndarray:
    """Return the MinHash signatures as a byte matrix with one row per text."""
    word_ids, starts, counts, vocabulary = _shingle_positions(
        texts, settings.shingle_words
    )
    word_hashes = np.append(np.uint64(0), prefix_hashes(vocabulary)[0])[word_ids]
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(settings.shingle_words):
        shingles = shingles * np.uint64(0x100000001B3) + word_hashes[starts + i]
    shingles = mix_bits(shingles).astype(np.uint32)

    multipliers = (
        mix_bits(np.arange(1, settings.values + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    text_offsets = sizes_to_offsets(counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, text_offsets)
        for multiplier in multipliers
    ]
    return mix_bits(np.stack(min_hashes, axis=1).astype(np.uint64)).astype(np.uint8)


def compute_min_matches(settings: JaccardSettings) -> dict[int, int]:
    """Map each number of values compared to the minimum matches needed to remain a candidate.

    With fewer matches, the posterior probability of meeting the threshold is below the tolerance,
    assuming a uniform prior on the similarity (Satuluri and Parthasarathy, 2012).
    """
    n_bins = 2000
    upper_edges = np.arange(1, n_bins + 1) / n_bins
    match_prob = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * (
        upper_edges - 0.5 / n_bins
    )
    step = settings.values_per_look
    min_matches = {}
    for n_compared in [*range(step, settings.values, step), settings.values]:
        n_matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = likelihood[:, upper_edges >= settings.threshold].sum(
            axis=1
        ) / likelihood.sum(axis=1)
        min_matches[n_compared] = int(np.argmax(posterior >= settings.tolerance))
    return min_matches


def find_candidate_pairs(
    batch: pa.RecordBatch, settings: JaccardSettings, min_matches: dict[int, int]
) -> Iterator[Pairs]:
    """Yield the row pairs that pass pruning, given complete tiles sorted by tile and ``block``.

    A pair that shares several bands is emitted only for the first, so it appears in just one tile.
    """
    signatures = strings_to_buffers(batch["signature"])[0].reshape(-1, settings.values)
    row_bands = batch["bucket"].to_numpy() & ((1 << BAND_BITS) - 1)
    band_keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(settings.band_values),
        len(signatures) * settings.bands,
        [None, pa.py_buffer(signatures)],
    )
    band_keys = _factorize(band_keys).reshape(-1, settings.bands).T.copy()

    for left, right in _iter_tile_pairs(batch):
        shares_band = (
            band_keys[row_bands[left], left] == band_keys[row_bands[left], right]
        )
        left = left[shares_band]
        right = right[shares_band]
        for band, keys in enumerate(band_keys[: row_bands[left].max(initial=0)]):
            no_earlier_match = (keys[left] != keys[right]) | (row_bands[left] <= band)
            left = left[no_earlier_match]
            right = right[no_earlier_match]

        n_matches = np.zeros(len(left), np.int64)
        start = 0
        for end, n_required in min_matches.items():
            n_matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            is_candidate, start = n_matches >= n_required, end
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        yield left, right


class ShingleSets:
    """Shingle sets for a batch of texts. Shingles are dictionary-encoded rather than hashed."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        word_ids, starts, counts, _ = _shingle_positions(texts, shingle_words)
        shingles = word_ids[starts]
        for i in range(1, shingle_words):
            shingles = _factorize(pa.array(shingles << 32 | word_ids[starts + i]))
        entries = np.sort(np.repeat(np.arange(len(texts)), counts) << 32 | shingles)
        entries = entries[np.diff(entries, prepend=-1) > 0]
        self._shingles = entries & 0xFFFFFFFF
        self._sizes = np.bincount(entries >> 32)
        self._offsets = sizes_to_offsets(self._sizes)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each text pair. Pairs must be sorted by ``left``."""
        overlap = np.zeros(len(left), np.int64)
        in_left = np.zeros(len(self._shingles) + 1, bool)
        group_starts = np.flatnonzero(np.diff(left, prepend=-1)).tolist()
        for group_start, group_end in zip(group_starts, [*group_starts[1:], len(left)]):
            left_shingles = self._shingles[
                self._offsets[left[group_start]] : self._offsets[left[group_start] + 1]
            ]
            in_left[left_shingles] = True
            for start, end in split_by_size(
                self._sizes[right[group_start:group_end]], _SHINGLE_BATCH_SIZE
            ):
                chunk = slice(group_start + start, group_start + end)
                sizes = self._sizes[right[chunk]]
                hits = in_left[
                    self._shingles[concat_ranges(self._offsets[right[chunk]], sizes)]
                ]
                overlap[chunk] = np.add.reduceat(
                    hits, sizes_to_offsets(sizes)[:-1], dtype=np.int64
                )
            in_left[left_shingles] = False
        return overlap / (self._sizes[left] + self._sizes[right] - overlap)


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer codes starting at 0."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _shingle_positions(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return flattened word ids, shingle start offsets, shingle counts per text, and the vocabulary.

    Word ids start at 1. Texts shorter than ``shingle_words`` are zero-padded to one shingle.
    """
    words, row_ids = split_words(pc.utf8_lower(texts))
    words = words.dictionary_encode()
    lengths = np.bincount(row_ids, minlength=len(texts))
    padded_lengths = np.maximum(lengths, shingle_words)
    offsets = sizes_to_offsets(padded_lengths)
    word_ids = np.zeros(offsets[-1], np.int64)
    word_ids[concat_ranges(offsets[:-1], lengths)] = words.indices.to_numpy() + 1
    counts = padded_lengths - shingle_words + 1
    return word_ids, concat_ranges(offsets[:-1], counts), counts, words.dictionary


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Pair each row with the later rows of its block, or with all rows of its tile's second block."""

    def find_group_ends(keys: tuple[str, ...]) -> np.ndarray:
        boundaries = np.append(find_group_starts(batch, keys), batch.num_rows)
        return np.repeat(boundaries[1:], np.diff(boundaries))

    row_ids = np.arange(batch.num_rows)
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal, row_ids + 1, find_group_ends((*TILE_KEYS, "block"))
    )
    pair_counts = find_group_ends(TILE_KEYS) - right_starts
    for start, end in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
        chunk = slice(start, end)
        yield np.repeat(row_ids[chunk], pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )
