"""Language-agnostic, document-level text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.arrays import (
    to_byte_buffers,
    dictionary_encode_lists,
    count_pairs,
    mix64,
    counts_to_group_ids,
    iter_text_slices,
)

# Each byte class produces one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "stuttered_words",
    "repeated_word_pairs",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in ``FEATURES``.

    An empty text produces a row of zeros.
    """
    matrix = np.zeros((len(texts), len(FEATURES)), np.float32)
    for rows in iter_text_slices(texts):
        chunk = texts[rows].fill_null("")
        features = _byte_features(chunk) | _word_features(chunk)
        features |= _line_features(chunk, features["words"])
        matrix[rows] = np.column_stack([features[name] for name in FEATURES])
    return matrix


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    sizes = np.diff(offsets)
    counts = np.bincount(
        counts_to_group_ids(sizes) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    freqs = counts / np.maximum(sizes, 1)[:, None]
    features = {
        name: freqs[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(freqs * np.log2(np.where(counts, freqs, 1))).sum(axis=1)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    rows, codes, dictionary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    word_counts = np.bincount(rows, minlength=len(texts))

    def average_per_word(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)) / np.maximum(word_counts, 1)

    lengths = pc.utf8_length(dictionary).to_numpy()[codes]
    distinct_rows, _, term_counts = count_pairs(rows, codes)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, distinct_rows, term_counts)
    bigram_ends = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    left = codes[bigram_ends - 1].astype(np.uint64)
    right = codes[bigram_ends].astype(np.uint64)
    bigram_hashes = mix64(left << np.uint64(32) | right).astype(np.uint32)
    bigram_rows, _, bigram_counts = count_pairs(rows[bigram_ends], bigram_hashes)
    return {
        "words": word_counts,
        "word_length": average_per_word(rows, lengths),
        "short_words": average_per_word(rows, lengths <= 3),
        "distinct_words": average_per_word(distinct_rows),
        "top_word": max_term_counts / np.maximum(word_counts, 1),
        "stuttered_words": average_per_word(rows[bigram_ends], left == right),
        "repeated_word_pairs": average_per_word(bigram_rows, bigram_counts - 1),
    }


def _line_features(texts: pa.Array, words: np.ndarray) -> dict[str, np.ndarray]:
    rows, codes, dictionary = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    line_counts = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
    data, offsets = to_byte_buffers(dictionary)
    has_terminal_punctuation = np.isin(data[offsets[1:] - 1], list(b'.!?"'))[codes]
    distinct_rows, _, occurrences = count_pairs(rows, codes)
    return {
        "words_per_line": words / line_counts,
        "repeated_lines": np.bincount(distinct_rows, occurrences - 1, len(texts))
        / line_counts,
        "finished_lines": np.bincount(rows, has_terminal_punctuation, len(texts))
        / line_counts,
    }
