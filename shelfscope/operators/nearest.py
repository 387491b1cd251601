"""Exact nearest-neighbour search kernels that run on one tile of word vectors per task."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of vectors sampled per cluster centre when fitting k-means.
SAMPLE_PER_CENTRE = 32
_KMEANS_ITERATIONS = 5
_ROWS_PER_BATCH = 8192
_TOLERANCE = 1e-6


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix of unit (or zero) rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return _normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def fit_centres(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centres with spherical k-means, seeded from the first non-zero rows."""
    nonzero = sample[sample.any(axis=1)]
    centres = nonzero[:k] if len(nonzero) else np.eye(1, sample.shape[1])
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centre(nonzero, centres), nonzero)
        centres = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centres
        )
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate([(batch @ centres.T).argmax(axis=1) for batch in batches])


class ClusteredVectors:
    """Search index that groups n unit vectors into about sqrt(n) clusters with angular radii."""

    def __init__(self, vectors: np.ndarray) -> None:
        num_clusters = math.isqrt(len(vectors))
        sample = np.random.default_rng(0).permutation(vectors)[
            : num_clusters * SAMPLE_PER_CENTRE
        ]
        self._vectors = vectors
        self._centres = fit_centres(sample, num_clusters)
        labels = nearest_centre(vectors, self._centres)
        self._members = [
            np.flatnonzero(labels == label) for label in range(len(self._centres))
        ]
        self._radii = np.zeros(len(self._centres))
        np.maximum.at(
            self._radii,
            labels,
            _cosine_to_angle(np.sum(vectors * self._centres[labels], axis=1)),
        )
        self.pairs_scored = 0

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and similarities that may exceed each query's threshold.

        Each query probes its nearest cluster first, then only clusters whose similarity upper
        bound exceeds its current k-th best match. Unfilled slots have a similarity of ``-inf``.
        """
        angles = _cosine_to_angle(self._centres @ queries.T)
        upper_bounds = np.cos(np.maximum(angles - self._radii[:, None] - _TOLERANCE, 0))
        nearest = angles.argmin(axis=0)
        top_indices = np.zeros((len(queries), k), np.int64)
        top_scores = np.full(top_indices.shape, -np.inf)
        cutoffs = thresholds.copy()
        for probe_nearest in (True, False):
            for cluster, members in enumerate(self._members):
                is_eligible = (nearest == cluster) == probe_nearest
                rows = np.flatnonzero(is_eligible & (upper_bounds[cluster] > cutoffs))
                scores = queries[rows] @ self._vectors[members].T
                self.pairs_scored += scores.size
                improved = scores.max(axis=1, initial=-np.inf) > cutoffs[rows]
                rows, scores = rows[improved], np.hstack(
                    [top_scores[rows[improved]], scores[improved]]
                )
                candidates = np.hstack(
                    [top_indices[rows], np.tile(members, (len(rows), 1))]
                )
                top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
                top_scores[rows] = np.take_along_axis(scores, top_k, axis=1)
                top_indices[rows] = np.take_along_axis(candidates, top_k, axis=1)
                cutoffs[rows] = np.maximum(cutoffs[rows], top_scores[rows].min(axis=1))
        return top_indices, top_scores


def find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query ``word`` with similarity above its ``floor``."""
    index = ClusteredVectors(normalize_rows(candidates["word_vector"]))
    results = []
    for batch in queries.combine_chunks().to_batches(_ROWS_PER_BATCH):
        thresholds = batch["floor"].to_numpy()
        indices, scores = index.search(
            normalize_rows(batch["word_vector"]), thresholds, k
        )
        is_match = scores > thresholds[:, None]
        matches = {
            "word": batch["word"].take(np.nonzero(is_match)[0]),
            "synonym": candidates["word"].take(indices[is_match]),
            "similarity": scores[is_match].clip(-1, 1),
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results)


def find_candidate_cells(words: pa.Table, centres: np.ndarray) -> pa.Table:
    """Return one row per word and other ``cell`` that may contain a match above its ``floor``.

    A Voronoi cell is the set of vectors nearest to a centre. Any other cell lies entirely beyond
    the hyperplane bisecting the two centres, so it can be pruned when the word is farther from
    that hyperplane than from its current worst match.
    """
    assigned_cells = words["cell"].to_numpy()
    thresholds = words["floor"].to_numpy()
    scores = normalize_rows(words["word_vector"]) @ centres.T
    margin = np.take_along_axis(scores, assigned_cells[:, None], axis=1) - scores
    centre_distance = np.sqrt(
        np.maximum(2 - 2 * centres[assigned_cells] @ centres.T, 0)
    )
    radius = np.sqrt(1 - np.maximum(thresholds, 0) ** 2)
    is_candidate = margin <= centre_distance * radius[:, None] + _TOLERANCE
    is_candidate[np.arange(len(assigned_cells)), assigned_cells] = False
    rows, cells = np.nonzero(is_candidate)
    probes = words.select(["word", "word_vector", "floor"]).take(rows)
    return probes.append_column("cell", pa.array(cells))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
