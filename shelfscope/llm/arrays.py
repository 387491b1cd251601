"""Helpers for processing Arrow columns as flat NumPy arrays on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 2**21


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of consecutive rows, each totalling about ``target_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    bounds = np.append(
        np.flatnonzero(mark_run_starts((np.cumsum(sizes) - sizes) // target_bytes)),
        len(sizes),
    )
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], target_bytes):
            yield batch[row_slice]


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of a string or binary array with no nulls."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large_type else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy each ``data[start:end]`` range into a binary array. Ranges may overlap."""
    source = data.tobytes()
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([source[start:end] for start, end in bounds], pa.binary())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into one group index per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the non-empty strings; return row indices, codes and the dictionary."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    encoded = values.filter(is_non_empty).dictionary_encode()
    row_ids = counts_to_group_ids(lists.value_lengths().to_numpy())[
        is_non_empty.to_numpy(zero_copy_only=False)
    ]
    return row_ids, encoded.indices.to_numpy(), encoded.dictionary


def count_pairs(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, 32-bit code) pairs in sorted order, with their counts."""
    pairs = np.sort(row_ids << 32 | codes)
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )
