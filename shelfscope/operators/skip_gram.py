"""Word2vec training kernel (skip-gram with negative sampling) for one block of titles per task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight deltas are quantized to multiples of this unit so that their sum is order-independent.
CHANGE_UNIT = 2.0**-24
_WINDOW = 5
_NEGATIVES = 5
_BATCH_PAIRS = 1024
# Number of negative samples shared by all pairs in a batch.
_SHARED_NEGATIVES = 16
# Scale a word's updates in a batch down to this effective count to avoid overshooting.
_UPDATES_PER_WORD = 16


def train_block(
    titles: pa.Table,
    words: pa.Table,
    learning_rates: np.ndarray,
    rng: np.random.Generator,
) -> pa.Table:
    """Train one epoch on ``tokens`` per learning rate and return each word's weight ``change``.

    ``weights`` holds the word's input embedding followed by its context embedding.
    """
    words = words.sort_by("word")
    initial_weights = (
        words["weights"].combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    )
    input_weights, context_weights = (
        half.astype(np.float32) for half in np.hsplit(initial_weights, 2)
    )

    sentences = titles.sort_by("lot")["tokens"].combine_chunks()
    word_ids = (
        pc.index_in(sentences.flatten(), words["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    tokens = word_ids[word_ids >= 0]
    sentence_ids = sentences.value_parent_indices().to_numpy()[word_ids >= 0]
    noise_cdf = np.cumsum(np.bincount(tokens) ** 0.75)
    for learning_rate in learning_rates.tolist():
        pairs = _pairs(tokens, sentence_ids, rng)
        for start in range(0, pairs.shape[1], _BATCH_PAIRS):
            negatives = np.searchsorted(
                noise_cdf, rng.random(_SHARED_NEGATIVES) * noise_cdf[-1]
            )
            _step(
                input_weights,
                context_weights,
                *pairs[:, start : start + _BATCH_PAIRS],
                negatives,
                learning_rate,
            )

    deltas = np.rint(
        (np.hstack([input_weights, context_weights]) - initial_weights) / CHANGE_UNIT
    ).astype(np.int64)
    offsets = np.arange(len(words) + 1, dtype=np.int32) * deltas.shape[1]
    return words.select(["word"]).append_column(
        "change", pa.ListArray.from_arrays(offsets, deltas.ravel())
    )


def _pairs(
    tokens: np.ndarray, sentence_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return shuffled (word, context) pairs, sampling closer context words more often."""
    chunks = []
    for distance in range(1, _WINDOW + 1):
        left = np.flatnonzero(sentence_ids[distance:] == sentence_ids[:-distance])
        left = left[rng.integers(_WINDOW, size=len(left)) >= distance - 1]
        pair = np.stack([tokens[left], tokens[left + distance]])
        chunks += [pair, pair[::-1]]
    pairs = np.hstack(chunks)
    return pairs[:, rng.permutation(pairs.shape[1])]


def _step(
    input_weights: np.ndarray,
    context_weights: np.ndarray,
    words: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    learning_rate: float,
) -> None:
    word_vecs = input_weights[words]
    pos_vecs = context_weights[positives]
    neg_vecs = context_weights[negatives]
    neg_scale = _NEGATIVES / len(negatives)
    pos_grad = (
        learning_rate * _sigmoid(-np.einsum("ij,ij->i", word_vecs, pos_vecs))[:, None]
    )
    neg_grad = -learning_rate * neg_scale * _sigmoid(word_vecs @ neg_vecs.T)
    _apply_updates(
        input_weights,
        words,
        pos_grad * pos_vecs + neg_grad @ neg_vecs,
        np.ones(len(words)),
    )
    _apply_updates(
        context_weights,
        np.concatenate([positives, negatives]),
        np.vstack([pos_grad * word_vecs, neg_grad.T @ word_vecs]),
        np.repeat([1, neg_scale * len(words)], [len(words), len(negatives)]),
    )


def _apply_updates(
    vectors: np.ndarray, rows: np.ndarray, updates: np.ndarray, counts: np.ndarray
) -> None:
    damping = np.minimum(
        1, _UPDATES_PER_WORD / np.bincount(rows, counts)[rows], dtype=np.float32
    )
    flat_indices = rows[:, None] * vectors.shape[1] + np.arange(vectors.shape[1])
    np.add.at(
        vectors.ravel(), flat_indices.ravel(), (updates * damping[:, None]).ravel()
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
