"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index. Genes represent whole bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_BINS_PER_CROSSOVER = 8
_BINS_PER_MUTATION = 4


class Island:
    """Evolves a population of packings. Item ``lengths`` must not exceed ``capacity``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self.fewest_possible = _lower_bound(lengths, capacity)

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing, jittering item order by ``disorder``."""
        return self._best_fit(
            np.full(len(self._lengths), _UNASSIGNED, np.int32), disorder
        )

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio.

        Squaring favours a mix of full and nearly empty bins over evenly filled ones.
        """
        fill_ratios = self._fill(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def evolve(
        self, population: list[np.ndarray], num_offspring: int
    ) -> list[np.ndarray]:
        """Replace the worst packings with fitter offspring and return the population, best first.

        Stops early if a packing reaches the lower bound, returning only that optimal packing.
        """
        ranked = sorted(((self.cost(p), p) for p in population), key=_get_first)
        for _ in range(num_offspring):
            if ranked[0][1].max() < self.fewest_possible:
                return [ranked[0][1]]
            recipient_idx, donor_idx = np.sort(
                self._random.integers(len(ranked), size=2)
            )
            child = self.crossover(ranked[recipient_idx][1], ranked[donor_idx][1])
            cost = self.cost(child)
            if cost < ranked[-1][0] and cost not in map(_get_first, ranked):
                ranked.pop()
                insort(ranked, (cost, child), key=_get_first)
        return [packing for _, packing in ranked]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject better-filled bins from ``donor`` and reinsert displaced items using best fit.

        Recipient bins that share an item with an injected bin are removed. As a mutation, a few
        underfilled bins are removed too.
        """
        recipient_fill = self._fill(recipient)
        donor_fill = self._fill(donor)
        mean_recipient_fill = np.bincount(
            donor, recipient_fill[recipient]
        ) / np.bincount(donor)
        donor_weights = np.maximum(donor_fill - mean_recipient_fill, 0) * donor_fill
        injected_items = self._draw(donor_weights, _BINS_PER_CROSSOVER)[donor]
        removed_bins = self._draw(self._capacity - recipient_fill, _BINS_PER_MUTATION)
        removed_bins[recipient[injected_items]] = True
        child = np.where(removed_bins[recipient], _UNASSIGNED, recipient)
        child[injected_items] = len(recipient_fill) + donor[injected_items]
        return self._best_fit(child, disorder=self._random.uniform(0, 0.2))

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Place each unassigned item, longest first after jitter, in the fullest bin that fits."""
        assigned = packing != _UNASSIGNED
        in_use = np.bincount(packing[assigned]) > 0
        packing[assigned] = (np.cumsum(in_use) - 1)[packing[assigned]]
        free_space = self._capacity - np.bincount(
            packing[assigned], self._lengths[assigned]
        ).astype(np.int64)
        # Pack free space and bin index into one integer so binary search finds the best fit.
        open_bins = np.sort(
            (free_space << 32 | np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        num_bins = len(free_space)

        items = np.flatnonzero(~assigned)
        jittered_lengths = self._lengths[items] * (
            1 + disorder * self._random.random(len(items))
        )
        items = items[np.argsort(-jittered_lengths, kind="stable")]
        bin_ids = []
        for shifted_length in (self._lengths[items].astype(np.int64) << 32).tolist():
            index = bisect_left(open_bins, shifted_length)
            if index < len(open_bins):
                entry = open_bins.pop(index)
            else:
                entry = self._capacity << 32 | num_bins
                num_bins = num_bins + 1
            insort(open_bins, entry - shifted_length)
            bin_ids.append(entry & 0xFFFFFFFF)
        packing[items] = bin_ids
        return packing

    def _fill(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of up to ``max_samples`` entries, sampled in proportion to ``weights``."""
        mask = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        if cum_weights[-1]:
            samples = (
                self._random.random(self._random.integers(1, max_samples + 1))
                * cum_weights[-1]
            )
            mask[np.searchsorted(cum_weights, samples)] = True
        return mask


def _lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    The bound accounts for wasted space that only items below a length threshold could use.
    """
    sorted_lengths = np.sort(lengths).astype(np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0)
    small_end = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    bounds = (
        len(sorted_lengths)
        - large_start
        - (prefix_sums[small_end] - prefix_sums[large_start]) // capacity
    )
    return max(int(bounds.max()), int(np.sum(2 * sorted_lengths > capacity)))


def _get_first(pair: tuple) -> float:
    return pair[0]
