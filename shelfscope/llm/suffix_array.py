"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes at a sparse sample of positions are ranked first. For any two positions, a common shift of
less than ``PERIOD`` bytes puts both in the sample, so comparing two ranks breaks a tie of any
length. The suffix array can therefore be built one bucket at a time, storing only the sample ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfscope.llm.arrays import mark_run_starts

PERIOD = 64
# Every remainder modulo PERIOD is the difference of two of these.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 2**16
_WINDOW_BYTES_AT_ONCE = 2**19


class SuffixSorter:
    """Sorts the suffixes of ``data`` bytewise; a suffix precedes any that it is a prefix of."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
        # Aligned native integers are much faster to gather than overlapping big-endian ones.
        self._words = np.ndarray(
            len(data) + PERIOD, ">u8", padded, strides=(1,)
        ).astype(np.uint64)
        self._slot = np.searchsorted(COVER, np.arange(PERIOD))
        is_sampled = np.isin(
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
        )
        self._shift = (is_sampled[:, None] & is_sampled[None]).argmax(axis=2)
        self._rank_sample()

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``positions`` in suffix order, in buckets delimited by sampled splitters."""
        prefixes = self._word_at(positions)
        splitters = np.unique(np.sort(prefixes[::64])[:: max(1, BUCKET_SUFFIXES // 64)])
        bucket_ids = np.searchsorted(splitters, prefixes, side="right").astype(
            np.uint16
        )
        order = np.argsort(bucket_ids, kind="stable")
        for members in np.split(
            positions[order], np.flatnonzero(mark_run_starts(bucket_ids[order]))[1:]
        ):
            bucket = self._by_first_period(members)
            # Quicksort all tied groups at once. Each pivot becomes a singleton, so groups shrink.
            while len(bucket.tied):
                suffixes = bucket.tied_positions()
                pivots = bucket.pivots()
                shift = self._shift[suffixes % PERIOD, pivots % PERIOD]
                bucket.refine(
                    np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
                )
            yield bucket.order

    def _rank_sample(self) -> None:
        """Rank sampled suffixes by prefix doubling; whole-period steps stay within the sample."""
        sample = np.add.outer(np.arange(0, self._size + 1, PERIOD), COVER).ravel()
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        ordering = self._by_first_period(sample[sample < self._size])
        self._ranks[self._index(ordering.order)] = ordering.ranks(
            np.arange(len(ordering.order))
        )
        depth = PERIOD
        while len(tied_indices := ordering.tied):
            ordering.refine(self._rank(ordering.tied_positions() + depth))
            self._ranks[self._index(ordering.order[tied_indices])] = ordering.ranks(
                tied_indices
            )
            depth *= 2

    def _by_first_period(self, positions: np.ndarray) -> _PartialSuffixOrder:
        ordering = _PartialSuffixOrder(positions, self._word_at(positions))
        for depth in range(8, PERIOD, 8):
            ordering.refine(self._word_at(ordering.tied_positions() + depth))
        return ordering

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions]

    def _index(self, sample_positions: np.ndarray) -> np.ndarray:
        periods = sample_positions // PERIOD
        return periods * len(COVER) + self._slot[sample_positions - periods * PERIOD]

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of sampled positions.

        Ranks past the end of the data are negative and decreasing, so shorter suffixes sort first.
        """
        ranks = self._ranks[self._index(np.minimum(sample_positions, self._size))]
        return np.where(
            sample_positions < self._size, ranks, self._size - 1 - sample_positions
        )


class _PartialSuffixOrder:
    """Partially sorted suffix positions; ``tied`` holds the unresolved indices into ``order``."""

    def __init__(self, positions: np.ndarray, keys: np.ndarray) -> None:
        key_order = np.argsort(keys)
        self.order = positions[key_order]
        self._opens_group = np.append(mark_run_starts(keys[key_order]), True)
        self.tied = np.flatnonzero(~(self._opens_group[:-1] & self._opens_group[1:]))

    def tied_positions(self) -> np.ndarray:
        return self.order[self.tied]

    def ranks(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to the first index of its group. ``indices`` must cover whole groups."""
        return np.maximum.accumulate(np.where(self._opens_group[indices], indices, 0))

    def pivots(self) -> np.ndarray:
        """Return the suffix position in the middle of each tied index's group."""
        group_starts = np.flatnonzero(self._opens_group[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(
            self.order[self.tied[group_starts + group_sizes // 2]], group_sizes
        )

    def refine(self, keys: np.ndarray) -> None:
        """Split groups using one key per tied index, skipping groups whose keys are all equal."""
        is_group_start = self._opens_group[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[mark_run_starts(keys) & ~is_group_start]] = True
        indices = np.flatnonzero(needs_split[group_ids])
        key_order = indices[np.argsort(keys[indices])]
        sorted_indices = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
        ]
        self.order[self.tied[indices]] = self.order[self.tied[sorted_indices]]
        is_group_start[indices] |= mark_run_starts(keys[sorted_indices])
        self._opens_group[self.tied[indices]] = is_group_start[indices]
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``data`` that flag the ``starts`` of duplicate windows.

    The first flags every occurrence; the second flags all but one occurrence of each window.
    Identical windows of ``length`` bytes are adjacent in the suffix array.
    """
    is_repeated, is_redundant = np.zeros((2, len(data)), bool)
    predecessors = np.full(len(data), -1, np.int32)
    last_suffix = starts[:0]
    for bucket in SuffixSorter(data).buckets(starts):
        suffixes = np.concatenate([last_suffix, bucket])
        last_suffix = bucket[-1:]
        predecessors[suffixes[1:]] = suffixes[:-1]
    right = np.flatnonzero(predecessors >= 0)
    left = predecessors[right]
    is_equal = _compare_consecutive_windows(data, left, right, length)
    is_repeated[left[is_equal]] = is_redundant[right[is_equal]] = True
    return is_repeated | is_redundant, is_redundant


def _compare_consecutive_windows(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Compare like ``compare_windows``, optimized for pairs that mostly advance by one byte.

    If the previous pair is equal, only the last byte is new, so one full comparison covers a run.
    """
    ends_equal = data[left + length - 1] == data[right + length - 1]
    is_start = (
        mark_run_starts(left - right)
        | mark_run_starts(right - np.arange(len(right)))
        | mark_run_starts(ends_equal)
    )
    run_starts = np.flatnonzero(is_start)
    first_pair_equal = compare_windows(
        data, left[run_starts], right[run_starts], length
    )
    is_equal = np.repeat(first_pair_equal, np.diff(run_starts, append=len(right)))
    unresolved = np.flatnonzero(ends_equal & ~is_equal & ~is_start)
    is_equal[unresolved] = compare_windows(
        data, left[unresolved], right[unresolved], length
    )
    return is_equal


def compare_windows(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the ``length`` bytes at each pair of ``left`` and ``right`` offsets match."""
    is_equal = data[left + length - 1] == data[right + length - 1]
    candidate_pairs = np.flatnonzero(is_equal)
    chunk_size = max(1, _WINDOW_BYTES_AT_ONCE // length)
    for chunk_start in range(0, len(candidate_pairs), chunk_size):
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        pairs = candidate_pairs[chunk_start : chunk_start + chunk_size]
        is_equal[pairs] = (windows[left[pairs]] == windows[right[pairs]]).all(axis=1)
    return is_equal
