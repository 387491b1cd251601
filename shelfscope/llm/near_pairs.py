"""Executor-side steps of near-duplicate detection, run on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfscope.llm.arrays import (
    to_byte_buffers,
    mark_run_starts,
    from_byte_buffers,
    counts_to_offsets,
    concat_ranges,
    split_batches,
)
from shelfscope.llm.set_sketch import REGISTER, JointEstimate, build_sketches
from shelfscope.llm.shingles import ShingleSets

Batches = Iterator[pa.RecordBatch]
Numbers = TypeVar("Numbers", np.ndarray, Column)

_PAIRS_PER_BATCH = 2**13
_PARITY_WORDS = 64
_TEXT_BYTES_PER_BATCH = 2**19


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``percent``.

    With the default bands, the probability that a pair shares no band is five in a million at 80%
    similarity and six in a billion at 85%. A lower ``percent`` needs fewer registers per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def is_link(
        self, overlap: Numbers, left_size: Numbers, right_size: Numbers
    ) -> Numbers:
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100.0 * overlap >= self.percent * (left_size + right_size - overlap)


def sketch_texts(batches: Batches, settings: NearDedupSettings) -> Batches:
    """Replace ``text`` with its shingle set ``size`` and sketch ``registers``."""
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        sets = ShingleSets(batch["text"], settings.shingle_words)
        registers = build_sketches(
            sets.rows, sets.hashes(), len(batch), settings.registers
        )
        packed = from_byte_buffers(
            registers, np.arange(len(batch) + 1) * registers.strides[0]
        )
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(sets.sizes)
        )
        yield with_size.append_column("registers", packed)


def hash_shingles(batches: Batches, settings: NearDedupSettings) -> Batches:
    """Replace ``text`` with the hashes of its distinct ``shingles`` and a ``parities`` bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    for batch in split_batches(batches, "text"):
        sets = ShingleSets(batch["text"], settings.shingle_words)
        offsets = sets.offsets.astype(np.int32)
        hashes = sets.hashes()
        parities = np.zeros((len(batch), _PARITY_WORDS), np.uint64)
        word_indices = (hashes // 64 % _PARITY_WORDS).view(
            np.int64
        ) + sets.rows * _PARITY_WORDS
        np.bitwise_xor.at(parities.ravel(), word_indices, np.uint64(1) << hashes % 64)
        shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        packed = from_byte_buffers(
            parities, np.arange(len(batch) + 1) * parities.strides[0]
        )
        with_shingles = batch.drop_columns("text").append_column("shingles", shingles)
        yield with_shingles.append_column("parities", packed)


def pairs_in_tiles(
    batches: Batches, settings: NearDedupSettings, closest_only: bool
) -> Batches:
    """Pair each tile's ``probes`` with candidate ``targets`` from components of lower ``order``.

    With ``closest_only``, keep only the target with the highest similarity bound for each probe,
    and set ``has_more`` if other candidates were skipped.
    """
    for batch in batches:
        probes = batch["probes"].flatten()
        targets = batch["targets"].flatten()
        for probe, target, similarity in _iter_candidate_pairs(batch, settings):
            has_more = np.zeros(len(probe), bool)
            if closest_only:
                starts = np.flatnonzero(mark_run_starts(probe))
                has_more = np.diff(starts, append=len(probe)) > 1
                probe, target = (
                    probe[starts],
                    target[np.lexsort((-similarity, probe))[starts]],
                )
            vertex_ids = _fields((targets, probes), "vertex")
            yield pa.record_batch(
                {
                    "src": vertex_ids[0][target],
                    "dst": vertex_ids[1][probe],
                    "has_more": has_more,
                }
            )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, settings: NearDedupSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, target indices and similarity upper bounds for pairs that may link."""
    sides = tiles["probes"].flatten(), tiles["targets"].flatten()
    order, prefix_bound, size = (
        _fields(sides, name) for name in ("order", "reach", "size")
    )
    parities = [
        to_byte_buffers(side.field("parities"))[0]
        .view(np.uint64)
        .reshape(-1, _PARITY_WORDS)
        for side in sides
    ]
    for pairs in _iter_pair_indices(tiles):
        passes_prefix = settings.is_link(
            np.minimum(*_take_pair_values(prefix_bound, pairs)),
            *_take_pair_values(size, pairs),
        )
        pairs = pairs[:, passes_prefix & np.greater(*_take_pair_values(order, pairs))]
        sizes = _take_pair_values(size, pairs)
        hamming_distance = np.bitwise_count(
            np.bitwise_xor(*_take_pair_values(parities, pairs))
        ).sum(axis=1, dtype=np.int64)
        max_overlap = (sum(sizes) - hamming_distance) // 2
        is_candidate = settings.is_link(max_overlap, *sizes)
        yield *pairs[:, is_candidate], (max_overlap / (sum(sizes) - max_overlap))[
            is_candidate
        ]


def _iter_pair_indices(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield all (probe, target) index pairs per tile, keeping each probe's pairs in one chunk."""
    heights, widths = (
        tiles[side].value_lengths().to_numpy() for side in ("probes", "targets")
    )
    first_target = np.repeat(counts_to_offsets(widths)[:-1], heights)
    counts = np.repeat(widths, heights)
    splits = np.flatnonzero(
        mark_run_starts(counts_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH)
    )[1:]
    for probes in np.split(np.arange(len(counts)), splits):
        targets = concat_ranges(first_target[probes], counts[probes])
        yield np.stack([np.repeat(probes, counts[probes]), targets])


def _take_pair_values(
    sides: list[np.ndarray], pair_indices: np.ndarray
) -> list[np.ndarray]:
    return [
        values[indices] for values, indices in zip(sides, pair_indices, strict=True)
    ]


def linked_pairs(batches: Batches, settings: NearDedupSettings) -> Batches:
    """Filter ``left``/``right`` pairs by sketch estimate, then verify the candidates exactly."""
    for batch in batches:
        sides = batch["left"], batch["right"]
        registers = [
            to_byte_buffers(side.field("registers"))[0].view(REGISTER) for side in sides
        ]
        sketches = [flat.reshape(len(batch), -1) for flat in registers]
        estimate = JointEstimate(*sketches, *_fields(sides, "size"))
        texts = {side: batch[side].field("text") for side in ("left", "right")}
        pairs = pa.record_batch({"src": batch["src"], "dst": batch["dst"], **texts})
        candidates = pairs.filter(estimate.may_reach(settings.percent / 100))
        for chunk in split_batches([candidates], "right", _TEXT_BYTES_PER_BATCH):
            yield chunk.select(["src", "dst"]).filter(_verify_pairs(chunk, settings))


def _verify_pairs(pairs: pa.RecordBatch, settings: NearDedupSettings) -> np.ndarray:
    texts = pa.concat_arrays([pairs["left"], pairs["right"]]).dictionary_encode()
    sets = ShingleSets(texts.dictionary, settings.shingle_words)
    left, right = np.split(texts.indices.to_numpy(), 2)
    return settings.is_link(
        sets.intersections(left, right), sets.sizes[left], sets.sizes[right]
    )


def _fields(sides: tuple[pa.Array, pa.Array], name: str) -> list[np.ndarray]:
    return [side.field(name).to_numpy() for side in sides]
