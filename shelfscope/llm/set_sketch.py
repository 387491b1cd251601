"""SetSketch (Ertl, 2021): 16-bit registers that are both mergeable and locality-sensitive.

Each register stores ``floor(1 - log_b(x))``, where ``b`` is just above 1 and ``x`` is the minimum
of one exponential sample per element. The sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

import numpy as np

from shelfscope.llm.arrays import mix64

REGISTER = np.dtype("<u2")
_BASE = 1.001
_RATE = 20
_GOLDEN_STEP = np.uint64(0x9E3779B97F4A7C15)
# Five standard deviations: the false negative rate for similar pairs is one in millions.
_DECISIVE_LOG_RATIO = 12.5
_GRID = np.linspace(0, 1, 41)


def build_sketches(
    set_ids: np.ndarray, hashes: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build one sketch per set from each element's set id and hash. Empty sets are all zeros.

    Each element assigns increasing, exponentially spaced points to random registers, and stops once
    they can no longer lower any register minimum in its set. Most stop after one or two points.
    """
    minima = np.full((n_sets, n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = max(1, n_drawn // 3)
        steps = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64) * _GOLDEN_STEP
        bits = mix64(steps[:, None] + hashes).view(np.int64)
        gaps = -np.log(((bits >> 24 & 2**40 - 1) + 0.5) * 2.0**-40)
        points = last_points + gaps.cumsum(axis=0)
        register_indices = set_ids * n_registers + (
            (bits & 2**24 - 1) * n_registers >> 24
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        hashes = hashes[active]
        last_points = points[-1, active]
        n_drawn = n_drawn + batch_size
    registers = 1 - np.log(minima / (_RATE * n_registers)) / np.log(_BASE)
    return registers.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs of sketches into the sketches of their set unions."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood Jaccard similarity estimate from pairs of sketches and their set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_size / (left_size + right_size)
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def most_likely(self) -> np.ndarray:
        log_likelihoods = self._log_likelihood(_GRID[:, None] * self._ceiling)
        return _GRID[log_likelihoods.argmax(axis=0)] * self._ceiling

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out ``threshold``."""
        estimate = self.most_likely()
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        is_rejected = (estimate < threshold) & (log_ratio > _DECISIVE_LOG_RATIO)
        return (self._ceiling >= threshold - 1e-9) & ~is_rejected

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        left_share = self._left_share
        right_share = 1 - self._left_share
        p_above = _higher_register_probability(left_share - right_share * similarity)
        p_below = _higher_register_probability(right_share - left_share * similarity)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)


def _higher_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given its exclusive union share."""
    return -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / np.log(_BASE)
