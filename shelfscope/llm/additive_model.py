"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of table lookups, one per feature and one per selected feature pair. The
tables are learned by cyclic gradient boosting of shallow trees, one term at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    A split must reduce the deviance (twice the training loss) by more than ``min_gain``.
    """

    bins: int = 64
    cycles: int = 80
    pairs: int = 8
    pair_cycles: int = 20
    learning_rate: float = 0.05
    penalty: float = 0.1
    min_gain: float = 0.5


@dataclass
class AdditiveModel:
    """A model with bin ``edges`` per feature and log-odds lookup ``tables`` per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, features[:, i]) for i, edges in enumerate(self.edges)
        ]


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training examples, every predicted probability is 0.5.
    """
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(column, settings.bins) for column in features.T],
        intercept,
        {},
    )
    booster = _Booster(model, features, labels, settings)
    splittable = [i for i, edges in enumerate(model.edges) if len(edges)]
    booster.boost([(i,) for i in splittable], settings.cycles)
    gains = {
        pair: booster.tree(pair)[1] for pair in itertools.combinations(splittable, 2)
    }
    top_pairs = sorted(gains, key=gains.get, reverse=True)[: settings.pairs]
    booster.boost([pair for pair in top_pairs if gains[pair]], settings.pair_cycles)
    return model


class _Booster:
    """Updates a model's lookup tables with Newton steps on the logistic loss."""

    def __init__(
        self,
        model: AdditiveModel,
        features: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings,
    ) -> None:
        self._model = model
        self._labels = labels
        self._settings = settings
        self._bins = model.bins(features)
        self._log_odds = np.full(len(labels), model.intercept)

    def boost(self, terms: Sequence[Term], cycles: int) -> None:
        for term in list(terms) * cycles:
            step = self._settings.learning_rate * self.tree(term)[0]
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]

    def tree(self, term: Term) -> tuple[np.ndarray, float]:
        """Fit a tree of up to four leaves on the term's bins; return its lookup table and gain."""
        shape = [len(self._model.edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        probs = _sigmoid(self._log_odds)
        derivatives = self._labels - probs, probs * (1 - probs)
        histogram = np.stack(
            [
                np.bincount(flat_bins, d, np.prod(shape)).reshape(shape)
                for d in derivatives
            ]
        )
        return (
            self._intervals(histogram, depth=2)
            if len(term) == 1
            else self._quadrants(histogram)
        )

    def _intervals(self, histogram: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
        total = histogram.sum(axis=1, keepdims=True)
        left = histogram.cumsum(axis=1)[:, :-1]
        gains = self._merit(left) + self._merit(total - left) - self._merit(total)
        if not depth or gains.max(initial=0) <= self._settings.min_gain:
            return np.full(histogram.shape[1], self._step(total)), 0.0
        children = np.split(histogram, [gains.argmax() + 1], axis=1)
        return (
            np.concatenate(
                [self._intervals(child, depth - 1)[0] for child in children]
            ),
            gains.max(),
        )

    def _quadrants(self, histogram: np.ndarray) -> tuple[np.ndarray, float]:
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = [
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        ]
        gains = sum(map(self._merit, quadrants)) - self._merit(total)
        split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
        if gains[split_row, split_col] <= self._settings.min_gain:
            return np.zeros(gains.shape), 0.0
        steps = np.array(
            [self._step(quadrant[:, split_row, split_col]) for quadrant in quadrants]
        )
        rows, columns = np.indices(gains.shape)
        return (
            steps[2 * (rows > split_row) + (columns > split_col)],
            gains[split_row, split_col],
        )

    def _step(self, derivative_sums: np.ndarray) -> np.ndarray:
        return derivative_sums[0] / (derivative_sums[1] + self._settings.penalty)

    def _merit(self, derivative_sums: np.ndarray) -> np.ndarray:
        return derivative_sums[0] * self._step(derivative_sums)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return np.empty(0)
    num_gaps = max_bins // 8
    ranks = np.linspace(0, len(values), max_bins - num_gaps, endpoint=False)[1:]
    quantile_idx = np.searchsorted(counts.cumsum(), ranks).clip(max=len(distinct) - 2)
    split_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct), kind="stable")[:num_gaps]
    )
    return (distinct[split_idx].astype(float) + distinct[split_idx + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
