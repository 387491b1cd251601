"""Track CSV quote state across the lines of a file block, within the task that reads it.

A scan yields a block's lines in order, so no shuffle or sort is needed.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEYS = ["file_name", "block"]
_QUOTE_STATE_TYPE = "struct<open:boolean,start:long>"
TRACE_SCHEMA = f"file_name string, block long, line string, index long, if_outside {_QUOTE_STATE_TYPE}, if_inside {_QUOTE_STATE_TYPE}"


def trace_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each line with its ``index`` in the block and its two possible quote states.

    Input flags indicate whether a line ``opens`` a quoted field when it starts outside quotes, and
    whether it ``keeps_open`` a field and ``continues`` the record when it starts inside quotes.
    ``if_outside`` and ``if_inside`` hold the result for each initial state of the block: whether a
    field is ``open`` after the line, and the ``start`` index of the line's record (null if the
    record starts in an earlier block).
    """
    for _, block_batches in itertools.groupby(
        _split_batches_by_block(batches), key=_get_block_key
    ):
        offset, states = 0, {
            "if_outside": _QuoteState(False),
            "if_inside": _QuoteState(True),
        }
        for lines in block_batches:
            index = np.arange(offset, offset + len(lines))
            offset += len(lines)
            passthrough_columns = {name: lines[name] for name in (*BLOCK_KEYS, "line")}
            state_columns = {
                name: state.follow(lines, index) for name, state in states.items()
            }
            yield pa.record_batch(
                passthrough_columns | {"index": index} | state_columns
            )


class _QuoteState:
    """The running quote state of a block, given whether it starts inside quotes."""

    def __init__(self, inside: bool) -> None:
        self._open, self._start = inside, -1

    def follow(self, lines: pa.RecordBatch, index: np.ndarray) -> pa.StructArray:
        """Advance through ``lines`` and return the quote state after each one.

        Each line resets, toggles or preserves the state. Toggles are counted from the last reset.
        """
        opens, keeps_open, continues = (
            np.asarray(lines[name]) for name in ("opens", "keeps_open", "continues")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~keeps_open)
        is_reset = opens == keeps_open
        base_state = np.append(self._open, (opens ^ toggle_parity)[is_reset])[
            np.cumsum(is_reset)
        ]
        is_open = base_state ^ toggle_parity
        is_continuation = np.append(self._open, is_open[:-1]) & continues
        start = np.maximum.accumulate(np.where(is_continuation, self._start, index))
        self._open, self._start = is_open[-1], start[-1]
        fields = [pa.array(is_open), pa.array(start, mask=start < 0)]
        return pa.StructArray.from_arrays(fields, ["open", "start"])


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = (
            batch["file_name"].dictionary_encode().indices.to_numpy(),
            batch["block"].to_numpy(),
        )
        offsets = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0)).tolist()
        yield from (
            batch[start:end]
            for start, end in itertools.pairwise([*offsets, len(batch)])
        )


def _get_block_key(lines: pa.RecordBatch) -> list[object]:
    return [lines[name][0].as_py() for name in BLOCK_KEYS]
