"""NumPy and Arrow kernels that run inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHED = 2**31 - 1


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup the batches into tables of ``batch_size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``vertex`` of the ``(src, dst)`` edges to its connected component's ``root``."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary), dtype=src.dtype)
    while src.size:
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return pa.record_batch(
        {"vertex": endpoints.dictionary, "root": endpoints.dictionary.take(root)}
    )


def resolve_remaining_waves(links: pa.Table, wait_for_all: bool) -> pa.Table:
    """Resolve one group's ``waiting`` products by propagating values along their links.

    A link delivers the ``value`` of its ``asin`` ``delay`` waves after that product is resolved.
    A product resolves to the mean of the values received at its first ``arrival``, or by its last
    with ``wait_for_all``. Unresolved products are omitted.
    """
    endpoints = pa.concat_arrays(
        links["waiting"].chunks + links["asin"].chunks
    ).dictionary_encode()
    receiver, sender = np.split(endpoints.indices.to_numpy(), 2)
    size = len(endpoints.dictionary)
    delay = links["delay"].to_numpy()
    arrival = links["arrival"].fill_null(_UNREACHED).to_numpy().copy()
    values = links["value"].fill_null(0.0).to_numpy().copy()
    required = (
        np.bincount(receiver, minlength=size)
        if wait_for_all
        else np.ones(size, np.int64)
    )
    wave = np.full(size, _UNREACHED, np.int32)
    sums = np.zeros(size)
    counts = np.zeros(size)
    while (current_wave := arrival.min()) < _UNREACHED:
        incoming = np.flatnonzero(arrival == current_wave)
        arrival[incoming] = _UNREACHED
        incoming = incoming[wave[receiver[incoming]] == _UNREACHED]
        np.add.at(sums, receiver[incoming], values[incoming])
        np.add.at(counts, receiver[incoming], 1)
        wave[
            receiver[incoming][
                counts[receiver[incoming]] >= required[receiver[incoming]]
            ]
        ] = current_wave
        outgoing = np.flatnonzero(wave[sender] == current_wave)
        arrival[outgoing], values[outgoing] = (
            current_wave + delay[outgoing],
            sums[sender[outgoing]] / counts[sender[outgoing]],
        )
    result = {
        "asin": endpoints.dictionary,
        "wave": wave,
        "value": sums / np.maximum(counts, 1),
    }
    return pa.table(result).filter(wave < _UNREACHED)
