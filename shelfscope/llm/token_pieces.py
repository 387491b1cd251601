"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfscope.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    split_batches,
    iter_text_slices,
)
from shelfscope.llm.frames import repartition_if_small, text_or_empty
from shelfscope.llm.word_cache import ID, CachingEncoder
from shelfscope.llm.worker_state import cache_per_worker

# Leading bytes of UTF-8 sequences that may encode whitespace or control characters.
_MAYBE_BLANK = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_UNSURE, _VISIBLE, _PUNCTUATION, _ALPHANUMERIC = range(4)
_BYTES_PER_CALL = 2**13
_TEXT_BYTES_PER_BATCH = 2**20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return ``doc_id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids`` per piece.

    Each text is encoded with the given ``tokenizers`` file, without adding special tokens, and
    ``end_id`` is appended; a null or empty text produces only that id. Only documents longer than
    ``capacity`` are split, and every piece after the first is full. Ids are stored as little-endian
    uint32. Each row is processed independently, regardless of its ``doc_id``.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, Path(tokenizer_path).read_bytes()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = get_encoder().encode(batch["text"])
            num_tokens = np.diff(offsets) + 1
            num_pieces = -(-num_tokens // capacity)
            row = counts_to_group_ids(num_pieces)
            piece = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            end = num_tokens[row] - (num_pieces[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": from_byte_buffers(
                        ids_with_eos, counts_to_offsets(length) * ID.itemsize
                    ),
                }
            )

    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Encoder(CachingEncoder):
    """A tokenizer that caches results per word wherever that is guaranteed to preserve the ids."""

    def __init__(self, tokenizer_json: bytes) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kinds = _classify_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(texts)
        is_start = self._word_starts(data)
        # Added tokens are matched before pre-tokenization, so texts containing one are not split.
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for row in pc.indices_nonzero(
                pc.match_substring(texts, token.content)
            ).to_pylist():
                is_start[offsets[row] : offsets[row + 1]] = False
        return self._encode_by_words(data, offsets, is_start)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark positions where the byte-level pre-tokenizer splits regardless of context."""
        classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_visible = classes >= _VISIBLE
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_start[1:] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
        is_start[2:] |= (
            (classes[:-2] > _VISIBLE) & (data[1:-1] == ord("\n")) & is_visible[2:]
        )
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        ids = [np.empty(0, ID)]
        counts = np.zeros(len(words), np.int64)
        for rows in iter_text_slices(words, _BYTES_PER_CALL):
            chunk = words[rows].to_pylist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID))
            counts[rows] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
        return from_byte_buffers(
            np.concatenate(ids), counts_to_offsets(counts) * ID.itemsize
        )


def _classify_bytes(tokenizer_config: dict) -> bytes:
    """Build a lookup table from each leading byte to its character class.

    Unless the tokenizer uses the plain byte-level configuration, every byte maps to ``_UNSURE``
    and texts are tokenized without being split into words.
    """
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    classes = np.full(256, _VISIBLE, np.uint8)
    classes[list(string.punctuation.encode())] = _PUNCTUATION
    classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    classes[_MAYBE_BLANK if is_plain_byte_level else range(256)] = _UNSURE
    return classes.tobytes()
