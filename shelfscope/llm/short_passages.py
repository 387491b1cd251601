"""Detect repeated passages that meet the word threshold but are shorter than a byte window.

The core of a word n-gram spans from the last byte of its first word to the first byte of its last
word, so every string of n words contains one. Identical cores are grouped and then extended into
their boundary words for as long as at least two occurrences match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfscope.llm.arrays import (
    SLICE_BYTES,
    to_byte_buffers,
    mark_run_starts,
    copy_byte_ranges,
    split_batches,
)
from shelfscope.llm.bloom import BloomFilter
from shelfscope.llm.frames import (
    document_key,
    materialize_in_small_batches,
    repartition_if_small,
    text_or_empty,
    with_group_aggregates,
)
from shelfscope.workspace import materialize

_CORE_SCHEMA = "doc struct<doc_id:long,hash:long>, start long, before binary, core binary, after binary"


def find_repeated_short_passages(docs: DataFrame, words: int, length: int) -> DataFrame:
    """Return possibly overlapping spans as ``doc``, ``start`` and ``end`` rows.

    Each span is a repeated string of ``words`` words. Combined with the repeated strings of
    ``length`` bytes, the spans cover every repeated string of at least that many words.
    """
    if words < 2:
        raise ValueError("A repeated passage has two words or more.")
    data = text_or_empty().cast("binary")
    texts = repartition_if_small(docs).select(
        document_key().alias("doc"), data.alias("data")
    )
    cores = materialize_in_small_batches(
        texts.mapInArrow(
            partial(_extract_short_cores, words=words, length=length), _CORE_SCHEMA
        )
    )
    core_hash = xxhash64("core")
    location = struct("doc", "start")
    is_duplicate = count("*") > 1
    _, candidates = BloomFilter.of_repeats(cores, core_hash).split(cores, core_hash)
    duplicates = with_group_aggregates(
        candidates, "core", location, {"group": F.min(location)}, is_duplicate
    )
    core_spans = materialize(
        duplicates.withColumn("end", col("start") + F.length("core")).drop("core")
    )

    # A negative reach extends the core to the left; a positive reach extends it to the right.
    reach = col("reach")
    reach_range = sequence(-F.length("before"), F.length("after"))
    left = substring("before", reach, -reach)
    right = substring("after", 1, reach)
    extension = when(reach < 0, left).otherwise(right).alias("edge")
    extended = core_spans.withColumn("reach", explode(reach_range)).select(
        "doc",
        (col("start") + least(reach, lit(0))).alias("start"),
        (col("end") + greatest(reach, lit(0))).alias("end"),
        struct("group", "reach", extension).alias("passage"),
    )
    return with_group_aggregates(
        extended, "passage", location, {}, is_duplicate
    ).select("doc", "start", "end")


def _extract_short_cores(
    batches: Iterator[pa.RecordBatch], words: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``core`` shorter than ``length`` bytes, with its surrounding context.

    ``before`` and ``after`` hold the bytes that can extend the core without adding a word.
    """
    chunk_size = max(1, SLICE_BYTES // length)
    for batch in split_batches(batches, "data"):
        data, offsets = to_byte_buffers(batch["data"])
        starts, ends = _word_bounds(data, offsets)
        core_ends = starts[words - 1 :] + 1
        short_indices = np.flatnonzero(core_ends - ends[: len(core_ends)] + 1 < length)
        for chunk_start in range(0, len(short_indices), chunk_size):
            indices = short_indices[chunk_start : chunk_start + chunk_size]
            rows = np.searchsorted(offsets, starts[indices], side="right") - 1
            within_doc = core_ends[indices] <= offsets[rows + 1]
            indices = indices[within_doc]
            rows = rows[within_doc]
            core_start = ends[indices] - 1
            core_end = core_ends[indices]
            prev_end = np.where(indices > 0, ends[indices - 1], 0)
            next_word = indices + words
            next_start = np.where(
                next_word < len(starts), starts.take(next_word, mode="clip"), len(data)
            )
            context_start = np.maximum.reduce(
                [prev_end, offsets[rows], core_end - length]
            )
            context_end = np.minimum.reduce(
                [next_start, offsets[rows + 1], core_start + length]
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": core_start - offsets[rows],
                    "before": copy_byte_ranges(data, context_start, core_start),
                    "core": copy_byte_ranges(data, core_start, core_end),
                    "after": copy_byte_ranges(data, core_end, context_end),
                }
            )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and text boundaries."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.append(mark_run_starts(in_word), True)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )
