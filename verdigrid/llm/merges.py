"""Vectorized BPE merges for batches of short words, which account for most of the encoding work."""

from __future__ import annotations

import json
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from verdigrid.llm.arrays import strings_to_buffers, sizes_to_offsets

LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
"""Letters allowed in a plain word: the Latin-1 letters, which normalizers map byte for byte."""

_MAX_WORD_LENGTH = 40
_NO_SYMBOL = -1


class MergeTable:
    """BPE encoder for plain words: a single run of :data:`LETTERS` with an optional leading space.

    The byte-to-token mapping is derived from the tokenizer, and the table is then validated against
    it. On a mismatch, as with tokenizers that are not byte-level, no word is treated as plain.
    """

    def __init__(self, tokenizer_json: str, tokenizer: Tokenizer):
        model = json.loads(tokenizer_json)["model"]
        self._pattern = None
        if model["type"] != "BPE" or model.get("ignore_merges"):
            return
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab.get(left + right, _NO_SYMBOL) for left, right in merges]
        )

        self._inner, self._final = np.full((2, 256), _NO_SYMBOL)
        for character in LETTERS + " \n":
            for byte, symbol in zip(
                character.encode(), _pre_tokenize(tokenizer, character)
            ):
                self._inner[byte] = vocab.get(symbol, _NO_SYMBOL)
                self._final[byte] = vocab.get(symbol + suffix, _NO_SYMBOL)
        prefixes = " \n" if self._inner[ord("\n")] == _NO_SYMBOL else " "
        probes = [
            f"{prefix}{letter}tHe{letter}"
            for prefix in ("", *prefixes)
            for letter in LETTERS
        ]
        expected = [
            tokenizer.encode(probe, add_special_tokens=False).ids for probe in probes
        ]
        if (
            self._pairs.is_unique
            and self.encode(pa.array(probes)).to_pylist() == expected
        ):
            self._pattern = rf"\A[{prefixes}]?[{LETTERS}]{{1,{_MAX_WORD_LENGTH}}}\z"

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that :meth:`encode` supports."""
        if self._pattern is None:
            return np.zeros(len(words), bool)
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each plain word.

        Words with the same symbol count are processed as one matrix. Each word merges its
        highest-priority pair (the leftmost on ties) and moves to the next narrower matrix, until no
        merge applies.
        """
        data, offsets = strings_to_buffers(words)
        symbols = self._inner[data]
        starts = offsets[:-1]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[data[last_positions]]
        starts = starts + (symbols[starts] == _NO_SYMBOL)
        lengths = offsets[1:] - starts
        ids = np.full(len(data), _NO_SYMBOL, np.int32)

        max_length = lengths.max(initial=0)
        positions = starts[:0]
        matrix = np.zeros((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_starts = starts[lengths == length]
            columns = np.arange(length)
            positions = np.concatenate([positions, new_starts])
            matrix = np.concatenate([matrix, symbols[new_starts[:, None] + columns]])
            if length == 1:
                ids[positions] = matrix[:, 0]
                break
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self._pairs.get_indexer(
                (matrix[:, :-1] << 32 | matrix[:, 1:]).ravel()
            )
            best_pair = ranks.view(np.uint64).reshape(-1, length - 1).argmin(axis=1)
            ranks = ranks[np.arange(len(best_pair)) * (length - 1) + best_pair]
            finished = np.flatnonzero(ranks < 0)
            active = np.flatnonzero(ranks >= 0)
            ids[positions[finished, None] + columns] = matrix.take(finished, axis=0)
            positions = positions[active]
            flat = matrix.take(active, axis=0).ravel()
            merge_indices = np.arange(len(active)) * length + best_pair[active]
            flat[merge_indices] = self._merged[ranks[active]]
            matrix = np.delete(flat, merge_indices + 1).reshape(-1, length - 1)
        is_valid = ids != _NO_SYMBOL
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(is_valid)[offsets], ids[is_valid]
        )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer, and concatenate the resulting pieces."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return text
    return "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))
