"""Represent texts as exact sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfscope.llm.arrays import (
    dictionary_encode_lists,
    count_pairs,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)


class ShingleSets:
    """The distinct ``width``-word shingles of each text; a shorter text yields one shingle.

    Words are split on ASCII whitespace, with A-Z lowercased. ``codes`` holds shingle ids that are
    collision-free within the batch, and ``offsets`` delimits each text's codes.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        word_rows, word_codes, self._words = dictionary_encode_lists(words)
        word_counts = np.bincount(word_rows, minlength=len(texts))
        shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        # Pad after each text so that short texts still fill a complete shingle.
        padded = np.full(
            len(word_codes) + width * (len(texts) + 1), len(self._words), np.int32
        )
        padded[np.arange(len(word_codes)) + width * word_rows] = word_codes
        starts = concat_ranges(
            counts_to_offsets(word_counts + width)[:-1], shingle_counts
        )
        shingles = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        buffers = [None, pa.py_buffer(shingles)]
        packed = pa.Array.from_buffers(pa.binary(4 * width), len(starts), buffers)
        encoded = packed.dictionary_encode()
        self._shingles = np.empty((len(encoded.dictionary), width), np.int32)
        self._shingles[encoded.indices.to_numpy()] = shingles

        self.rows, self.codes, _ = count_pairs(
            counts_to_group_ids(shingle_counts), encoded.indices.to_numpy()
        )
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``codes`` that is stable across tasks."""
        words = self._words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64
        )
        hashes = np.zeros(len(self._shingles), np.uint64)
        for column in self._shingles.T:
            hashes = mix64(hashes + word_hashes[column])
        return hashes[self.codes]

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of texts ``left[i]`` and ``right[i]``."""
        rows = np.concatenate([left, right])
        codes = self.codes[concat_ranges(self.offsets[rows], self.sizes[rows])]
        pair_ids, _, counts = count_pairs(
            counts_to_group_ids(self.sizes[rows]) % len(left), codes
        )
        return np.bincount(pair_ids[counts == 2], minlength=len(left))
