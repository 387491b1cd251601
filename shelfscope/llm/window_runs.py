"""Executor-side steps of substring deduplication.

A window is any ``length`` consecutive bytes of a document. Its key is its minimizer: the minimum
hash among its substrings of ``length - choices + 1`` bytes. Identical windows always share a key,
and adjacent windows usually do. Consecutive windows with the same minimizer form a run, which is
shuffled as a single piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfscope.llm.arrays import (
    to_byte_buffers,
    mark_run_starts,
    copy_byte_ranges,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    split_batches,
)
from shelfscope.llm.suffix_array import compare_windows, find_repeated_windows

Batches = Iterator[pa.RecordBatch]

# Approximate amount of text per suffix array.
SHARD_BYTES = 2**21
_PLACE_BITS = 16


def find_runs(batches: Batches, length: int, choices: int, seed: int) -> Batches:
    """Yield the ``runs`` in each ``source``'s ``data``.

    Each run has a ``key``, a byte offset ``at`` and a count of ``windows``. Periodic text produces
    consecutive identical runs. Only the first is emitted, with the number of windows in its
    immediate repeats stored in ``echo``.
    """
    splitter = _RunSplitter(length, choices, seed)
    for batch in split_batches(batches, "data"):
        data, offsets = to_byte_buffers(batch["data"])
        block_starts = range(0, len(data) - length + 1, splitter.block)
        if block_starts:
            columns = zip(
                *(splitter.runs(data, offsets, start) for start in block_starts),
                strict=True,
            )
            rows, keys, *int_columns = map(np.concatenate, columns)
            fields = [values.astype(np.int32) for values in int_columns]
            runs = pa.StructArray.from_arrays(
                [keys, *fields], ["key", "at", "windows", "echo"]
            )
            list_offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            run_lists = pa.ListArray.from_arrays(list_offsets, runs)
            yield pa.record_batch({"source": batch["source"], "runs": run_lists})


def attach_text(batches: Batches, length: int) -> Batches:
    """Explode ``runs`` into one row per run, with its ``data`` and its ``start`` in the ``doc``."""
    for batch in split_batches(batches, "data"):
        data, offsets = to_byte_buffers(batch["data"])
        rows, runs = (
            counts_to_group_ids(batch["runs"].value_lengths().to_numpy()),
            batch["runs"].flatten(),
        )
        run_offsets = runs.field("at").to_numpy()
        num_windows = runs.field("windows").to_numpy()
        sources = batch["source"].take(rows)
        starts = offsets[rows] + run_offsets
        yield pa.record_batch(
            {
                "doc": sources.field("doc"),
                "start": sources.field("start").to_numpy() + run_offsets,
                **{name: runs.field(name) for name in ("echo", "group", "is_split")},
                "data": copy_byte_ranges(
                    data, starts, starts + num_windows + length - 1
                ),
            }
        )


def sort_shards(batches: Batches, length: int) -> Batches:
    """Find duplicates in runs sorted by ``group``, processing shards of complete groups.

    An output row with null ``data`` is a repeated span of a ``doc``. A row with ``data`` holds
    windows that still need to be compared with those in the other groups of their salted key.
    """
    buffered = []
    for batch in split_batches(batches, "data", SHARD_BYTES):
        last_group_start = np.flatnonzero(mark_run_starts(batch["group"].to_numpy()))[
            -1
        ]
        if last_group_start or (
            buffered and buffered[-1]["group"][-1] != batch["group"][0]
        ):
            yield from _sort_shard(
                pa.concat_batches([*buffered, batch[:last_group_start]]), length
            )
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield from _sort_shard(pa.concat_batches(buffered), length)


def _sort_shard(runs: pa.RecordBatch, length: int) -> Batches:
    encoded = runs["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    repeat_windows = runs["echo"].to_numpy()
    run_starts = runs["start"].to_numpy()
    data, offsets = to_byte_buffers(encoded.dictionary)
    num_windows = np.diff(offsets) - length + 1

    def get_window_starts(selection: np.ndarray) -> np.ndarray:
        return concat_ranges(offsets[:-1][selection], num_windows[selection])

    def build_span_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: pa.Array
    ) -> pa.RecordBatch:
        shift = run_starts[rows] - offsets[codes[rows]]
        bounds = {"start": starts + shift, "end": ends + shift}
        return pa.record_batch({"doc": runs["doc"].take(rows), **bounds, "data": texts})

    # Sort each distinct text only once. A text shared by multiple runs is already a duplicate.
    is_colliding = _mark_colliding_texts(codes, runs["group"].to_numpy())
    byte_mask = np.repeat(is_colliding, np.diff(offsets))
    is_repeated, is_redundant = np.zeros((2, len(data)), bool)
    if is_colliding.any():
        window_starts = concat_ranges(
            counts_to_offsets(np.diff(offsets)[is_colliding])[:-1],
            num_windows[is_colliding],
        )
        is_repeated[byte_mask], is_redundant[byte_mask] = find_repeated_windows(
            data[byte_mask], window_starts, length
        )
    is_repeated[get_window_starts(np.bincount(codes, 1 + repeat_windows) > 1)] = True
    starts, ends = _get_covered_spans(is_repeated, length)
    counts = np.diff(np.searchsorted(starts, offsets))
    rows, span_ids = counts_to_group_ids(counts[codes]), concat_ranges(
        counts_to_offsets(counts)[codes], counts[codes]
    )
    yield build_span_batch(
        rows,
        starts[span_ids],
        ends[span_ids] + repeat_windows[rows],
        pa.nulls(len(rows), pa.binary()),
    )

    is_pending = np.zeros(len(data), bool)
    is_pending[
        get_window_starts(
            np.unique(codes[runs["is_split"].to_numpy(zero_copy_only=False)])
        )
    ] = True
    starts, ends = _get_covered_spans(is_pending & ~is_redundant, length)
    rows = np.unique(codes, return_index=True)[1][
        np.searchsorted(offsets, starts, side="right") - 1
    ]
    yield build_span_batch(rows, starts, ends, copy_byte_ranges(data, starts, ends))


def _mark_colliding_texts(codes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Mark texts that share a group with a different text. Only these need suffix sorting.

    The windows within a run are all distinct, since each has its minimizer at a different offset.
    """
    is_group_start = mark_run_starts(groups)
    group_ids = np.cumsum(is_group_start)
    has_multiple_texts = (
        np.bincount(group_ids, mark_run_starts(codes) & ~is_group_start) > 0
    )
    return np.bincount(codes, has_multiple_texts[group_ids]) > 0


def _get_covered_spans(
    start_mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range covered by each sequence of consecutive marked window starts."""
    boundaries = np.flatnonzero(np.diff(start_mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] + length - 1


class _RunSplitter:
    """Finds runs in blocks small enough to fit in the CPU cache."""

    def __init__(self, length: int, choices: int, seed: int) -> None:
        self._length, self._choices = length, choices
        self.block = 2**_PLACE_BITS - choices
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        self._powers, self._inverses = (
            np.full(self.block + length, factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        self._inverses *= np.uint64(base)
        # Reuse buffers: allocating them for every block would cost more than the arithmetic.
        self._sums, self._hashes = np.zeros((2, self.block + length), np.uint64)
        self._least = np.empty((2, 2**_PLACE_BITS), np.uint32)
        self._places = np.arange(2**_PLACE_BITS, dtype=np.uint32)

    def runs(
        self, data: np.ndarray, offsets: np.ndarray, block_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row, key, start, window count and ``echo`` of each run in the block."""
        hashes = self._rolling_hashes(
            data[block_start : block_start + self.block + self._length - 1]
        )
        minimizer_positions = self._anchors(hashes)
        is_start = mark_run_starts(minimizer_positions)
        is_start[
            offsets[(offsets >= block_start) & (offsets < block_start + len(is_start))]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start) + block_start
        rows = np.searchsorted(offsets, starts, side="right") - 1
        windows_end = offsets[rows + 1] - self._length + 1
        ends = np.minimum(
            np.append(starts[1:], block_start + len(is_start)), windows_end
        )
        rows, starts, num_windows = (
            values[ends > starts] for values in (rows, starts, ends - starts)
        )
        keys = hashes[minimizer_positions[starts - block_start]].view(np.int64)

        is_new = (
            mark_run_starts(keys) | mark_run_starts(rows) | mark_run_starts(num_windows)
        )
        candidates = np.flatnonzero(~is_new)
        # A run's first and last windows cover all of its bytes, so only those need comparing.
        for window in (
            starts[candidates],
            starts[candidates] + num_windows[candidates] - 1,
        ):
            is_new[candidates] |= ~compare_windows(
                data, window - num_windows[candidates], window, self._length
            )
        new_runs = np.flatnonzero(is_new)
        repeat_windows = (np.diff(new_runs, append=len(starts)) - 1) * num_windows[
            new_runs
        ]
        return (
            rows[new_runs],
            keys[new_runs],
            (starts - offsets[rows])[new_runs],
            num_windows[new_runs],
            repeat_windows,
        )

    def _rolling_hashes(self, block: np.ndarray) -> np.ndarray:
        width = self._length - self._choices + 1
        sums = self._sums[: len(block) + 1]
        terms = self._hashes[: len(block)]
        np.cumsum(
            np.multiply(block, self._powers[: len(block)], out=terms), out=sums[1:]
        )
        hashes = np.subtract(
            sums[width:], sums[:-width], out=terms[: len(sums) - width]
        )
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer.

        Hashes are compared by their high bits, and ties resolve to the leftmost position.
        """
        minima, scratch = self._least[:, : len(hashes)]
        np.right_shift(hashes, np.uint64(32), out=minima, casting="unsafe")
        minima &= np.uint32(2**32 - 2**_PLACE_BITS)
        minima |= self._places[: len(hashes)]
        width = 1
        while width < self._choices:
            step = min(width, self._choices - width)
            next_minima = np.minimum(
                minima[:-step], minima[step:], out=scratch[: len(minima) - step]
            )
            minima, scratch, width = next_minima, minima, width + step
        return minima.astype(np.uint16)
