"""Word-level token cache, so that repeated words in a stream of texts are tokenised only once."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# Token ids are packed into binary values, four little-endian bytes each.
ID = np.dtype("<u4")
_MAX_WORDS = 600_000
_MAX_WORD_BYTES = 48
_PLACE_WEIGHTS = mix64(np.arange(1, _MAX_WORD_BYTES + 1, dtype=np.uint64)).view(
    np.int64
)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class CachingEncoder(ABC):
    """Base encoder that caches the token ids of a bounded number of short words."""

    def __init__(self) -> None:
        self._table = _WordTable()

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each of the given distinct words."""

    def _encode_by_words(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``offsets``, returning token ids and per-text offsets.

        ``word_starts`` marks boundaries in ``data`` that no token can span.
        """
        is_boundary = np.append(word_starts, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = to_byte_buffers(
            self._look_up(from_byte_buffers(data, boundaries))
        )
        return (
            ids.view(ID),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID.itemsize,
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        encoded = words.dictionary_encode()
        cached_ids = self._table.ids_of(encoded.dictionary)
        new_words = encoded.dictionary.filter(cached_ids.is_null())
        new_ids = self._encode_words(new_words.cast(pa.string()))

        is_cacheable = pc.less_equal(pc.binary_length(new_words), _MAX_WORD_BYTES)
        self._table.add(new_words.filter(is_cacheable), new_ids.filter(is_cacheable))
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
            encoded.indices
        )


class _WordTable:
    """Map from words to token ids, stored in flat arrays that use far less memory than a dict.

    Lookups search by hash and compare bytes to rule out collisions. When full, the table keeps
    the oldest half of its entries, which are mostly the frequent words.
    """

    def __init__(self) -> None:
        self._words = _BinaryColumn()
        self._ids = _BinaryColumn()
        # Sorted. A final sentinel points to the empty word in row 0, keeping searches in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._rows = np.zeros(1, np.int32)

    def ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the cached token ids of each word, or null on a cache miss."""
        rows = self._rows[np.searchsorted(self._hashes, _hashes_of(words))]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        return self._ids.take(pa.array(rows, mask=is_miss))

    def add(self, words: pa.BinaryArray, ids: pa.BinaryArray) -> None:
        hashes = _hashes_of(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, len(self._rows) + order)
        self._words.extend(words)
        self._ids.extend(ids)
        if len(self._rows) > _MAX_WORDS:
            keep_mask = self._rows < _MAX_WORDS // 2
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
            self._words.truncate(len(self._rows))
            self._ids.truncate(len(self._rows))


class _BinaryColumn:
    """Binary values in one buffer that grows in place, initialised with a single empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = np.zeros(2, np.int32)

    def take(self, rows: np.ndarray | pa.Array) -> pa.BinaryArray:
        return from_byte_buffers(
            np.frombuffer(self._data, np.uint8), self._offsets
        ).take(rows)

    def extend(self, values: pa.BinaryArray) -> None:
        data, offsets = to_byte_buffers(values)
        self._offsets = np.append(
            self._offsets, (len(self._data) + offsets[1:]).astype(np.int32)
        )
        self._data += data.data

    def truncate(self, count: int) -> None:
        self._offsets = self._offsets[: count + 1]
        del self._data[self._offsets[-1] :]


def _hashes_of(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word using a weighted sum of its first ``_MAX_WORD_BYTES`` bytes."""
    data, offsets = to_byte_buffers(pc.binary_slice(words, 0, _MAX_WORD_BYTES))
    lengths = np.diff(offsets)
    byte_positions = concat_ranges(np.zeros_like(lengths), lengths)
    return (
        np.diff(counts_to_offsets(data * _PLACE_WEIGHTS[byte_positions])[offsets])
        + lengths
    )
