"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards of a fixed mean size. Each shard is packed by an
island-model genetic algorithm, with each island sized for one task. Between epochs, a shuffle
migrates each island's best packing to the next island.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfscope.llm.arrays import mark_run_starts
from shelfscope.llm.bin_evolution import Island
from shelfscope.llm.frames import materialize_in_small_batches
from shelfscope.workspace import materialize

_PACKING_SCHEMA = "shard long, island int, lengths binary, bins binary, cost double"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. ``islands`` is per shard; ``children`` is per island per epoch."""

    capacity: int = 2048
    pieces_per_shard: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 60
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps within a sequence.

    Expects ``doc_id``, ``piece`` and ``length`` columns. Every row is placed exactly once,
    including duplicates and null ids. A null length counts as 0, and a piece of at least
    ``capacity`` tokens gets its own sequence. Which pieces share a sequence depends on the seed
    and their ids, not on the input partitioning.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed = materialize_in_small_batches(
        rows.withColumn("item", monotonically_increasing_id())
    )
    length = greatest("row.length", lit(0))
    piece_hash = xxhash64(
        lit(settings.seed), coalesce("row.doc_id", "item"), "row.piece"
    )
    packable = indexed.filter(length < settings.capacity)
    items = packable.select(
        piece_hash.alias("lot"), length.cast("int").alias("length"), "item"
    )

    shard_count = max(1, math.ceil(items.count() / settings.pieces_per_shard))
    by_shard = items.groupBy(pmod("lot", lit(shard_count)).alias("shard"))
    shards = materialize(
        by_shard.agg(sort_array(collect_list(struct("*"))).alias("items"))
    )
    packed_shards = shards.join(
        _find_best_packings(shards, shard_count, settings), "shard"
    )
    placements = packed_shards.mapInArrow(
        _places, "item long, sequence_id long, offset long"
    )
    return indexed.join(placements, "item", "left").select(
        "row.*",
        coalesce("sequence_id", "item").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary ``ids`` per sequence and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _find_best_packings(
    shards: DataFrame, shard_count: int, settings: PackingSettings
) -> DataFrame:
    """Return the ``bins`` of each shard's lowest-cost packing across all of its islands."""

    def init_islands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, items in zip(
                batch["shard"].to_pylist(), batch["items"], strict=True
            ):
                lengths = items.values.field("length").to_numpy().tobytes()
                islands = [(island, None, None) for island in range(settings.islands)]
                yield _build_packing_batch(shard, lengths, islands)

    # Islands are small but CPU-heavy, so Spark must not coalesce their partitions by size.
    shuffle_partitions = int(
        shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    task_count = min(shuffle_partitions, shard_count * settings.islands)
    packings = shards.mapInArrow(init_islands, _PACKING_SCHEMA)
    for epoch in range(settings.epochs):
        islands = packings.repartition(task_count, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_fn(epoch, settings), _PACKING_SCHEMA
        )
    best_bins = min_by("bins", struct("cost", "bins")).alias("bins")
    return packings.groupBy("shard").agg(best_bins)


def _make_epoch_fn(epoch: int, settings: PackingSettings):
    """Return a function that evolves one island and copies its best packing to the next island."""

    def evolve(table: pa.Table) -> pa.Table:
        shard, island_id, lengths = (
            table[name][0].as_py() for name in ("shard", "island", "lengths")
        )
        rng = np.random.default_rng([settings.seed, shard, island_id, epoch])
        island = Island(np.frombuffer(lengths, np.int32), settings.capacity, rng)
        # Sort so that a retried task produces the same offspring.
        unique_bins = sorted(set(table["bins"].drop_null().to_pylist()))
        population = [np.frombuffer(bins, np.int32) for bins in unique_bins] or [
            island.founder(noise) for noise in np.linspace(0, 0.5, settings.population)
        ]
        fittest = sorted(population, key=island.cost)[: settings.population]
        survivors = island.evolve(fittest, settings.children)
        destinations = [island_id] * len(survivors) + [
            (island_id + 1) % settings.islands
        ]
        assignments = zip(destinations, [*survivors, survivors[0]], strict=True)
        entries = [
            (dest, packing.tobytes(), island.cost(packing))
            for dest, packing in assignments
        ]
        return pa.Table.from_batches([_build_packing_batch(shard, lengths, entries)])

    return evolve


def _build_packing_batch(
    shard: int, lengths: bytes, entries: list[tuple]
) -> pa.RecordBatch:
    islands, bins, costs = zip(*entries, strict=True)
    return pa.record_batch(
        {
            "shard": pa.array([shard] * len(entries), pa.int64()),
            "island": pa.array(islands, pa.int32()),
            "lengths": pa.array([lengths] * len(entries), pa.binary()),
            "bins": pa.array(bins, pa.binary()),
            "cost": pa.array(costs, pa.float64()),
        }
    )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each item's sequence id and offset. A sequence uses the id of its first item."""
    for batch in batches:
        for shard_items, packing in zip(batch["items"], batch["bins"], strict=True):
            bins = np.frombuffer(packing.as_py(), np.int32)
            order = np.argsort(bins, kind="stable")
            items, lengths = (
                shard_items.values.field(f).to_numpy()[order]
                for f in ("item", "length")
            )
            bin_starts = np.flatnonzero(mark_run_starts(bins[order]))[bins[order]]
            offsets = np.cumsum(lengths, dtype=np.int64) - lengths
            yield pa.record_batch(
                {
                    "item": items,
                    "sequence_id": items[bin_starts],
                    "offset": offsets - offsets[bin_starts],
                }
            )
