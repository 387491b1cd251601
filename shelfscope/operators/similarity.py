"""Exact nearest-neighbour word search by cosine similarity. Only top matches are materialized."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shelfscope.functions.vectors import cosine
from shelfscope.operators.integrity import count_rows_by_key
from shelfscope.operators.kernels import rebatch
from shelfscope.operators.nearest import (
    SAMPLE_PER_CENTRE,
    find_top_k_matches,
    find_candidate_cells,
    fit_centres,
    nearest_centre,
    normalize_rows,
)
from shelfscope.operators.ranking import top_per_group
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.workspace import materialize

SYNONYMS = 10
# Target size of the k-means cells that partition the vocabulary. Tasks cluster them further.
WORDS_PER_CELL = 100_000
QUERIES_PER_TILE = 25_000
# Caps the number of cluster centres, and therefore the size of the sample used to fit them.
MAX_CELLS = 4_096

_ROWS_PER_BATCH = 2_000
_NO_FLOOR = -2.0
_MATCHES = "word string, synonym string, similarity double"
_PLACED = "word string, word_vector array<double>, floor double, cell long"


def find_synonyms(
    vectors: DataFrame, words: Sequence[str], count: int = SYNONYMS
) -> DataFrame:
    """Return the ``count`` nearest other words for a few query words, skipping unknown words."""
    query_rows = (
        vectors.filter(col("word").isin(*words)).select("word", "word_vector").collect()
    )
    scores = [
        struct(lit(word), col("word"), cosine(lit(vector), col("word_vector")))
        for word, vector in query_rows
    ]
    matches = array(scores).cast(f"array<struct<{_MATCHES}>>")
    return _rank_matches(vectors.select(inline(matches)), count)


def find_all_synonyms(vectors: DataFrame, count: int = SYNONYMS) -> DataFrame:
    """Return the ``count`` nearest other words for every word, with the query word's vector."""
    words = materialize(vectors.select("word", "word_vector"))
    # Request one extra match because the self-match is filtered out.
    return _rank_matches(_search_cells(words, count + 1), count).join(words, "word")


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    non_self_matches = matches.filter(col("word") != col("synonym"))
    ranked = top_per_group(
        non_self_matches, ["word"], [desc("similarity"), "synonym"], count
    )
    return ranked.select("word", "rank", "synonym", "similarity")


def _search_cells(words: DataFrame, count: int) -> DataFrame:
    """Search each word's assigned cell, then probe only cells that may contain a better match."""
    num_cells = min(MAX_CELLS, math.ceil(words.count() / WORDS_PER_CELL))
    if not num_cells:
        return create_local_dataframe(words.sparkSession, [], _MATCHES)
    sample = words.orderBy(xxhash64("word")).limit(num_cells * SAMPLE_PER_CENTRE)
    centres = fit_centres(normalize_rows(sample.toArrow()["word_vector"]), num_cells)

    def assign_cells(batches):
        for table in rebatch(batches, _ROWS_PER_BATCH):
            cell_ids = nearest_centre(normalize_rows(table["word_vector"]), centres)
            yield from table.append_column("cell", pa.array(cell_ids)).to_batches()

    def generate_probes(batches):
        for table in rebatch(batches, _ROWS_PER_BATCH):
            yield from find_candidate_cells(table, centres).to_batches()

    members = materialize(
        words.withColumn("floor", lit(_NO_FLOOR)).mapInArrow(assign_cells, _PLACED)
    )
    same_cell_matches = _search_tiles(members, members, count)
    if len(centres) == 1:
        return same_cell_matches
    same_cell_matches = materialize(same_cell_matches)
    scores = sort_array(collect_list("similarity"), asc=False)
    threshold = coalesce(get(scores, count - 1), lit(_NO_FLOOR))
    thresholds = same_cell_matches.groupBy("word").agg(threshold.alias("floor"))
    probes = (
        members.drop("floor")
        .join(thresholds, "word")
        .mapInArrow(generate_probes, _PLACED)
    )
    return same_cell_matches.union(_search_tiles(probes, members, count))


def _search_tiles(queries: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Match queries to their cell's members, hash-partitioning both sides of oversized cells."""
    cell_sizes = count_rows_by_key("cell", query_tiles=queries, member_tiles=members)
    limits = {"query_tiles": QUERIES_PER_TILE, "member_tiles": 2 * WORDS_PER_CELL}
    tile_counts = {name: ceil(col(name) / limit) for name, limit in limits.items()}
    # Safe to broadcast: one row per cell.
    grid = materialize(
        cell_sizes.withColumns(tile_counts).filter(least(*tile_counts) > 0)
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_id = pmod(xxhash64("word"), f"{side}_tiles").alias(f"{side}_tile")
        other_tile_ids = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1))
        # Re-alias columns to avoid ambiguous references when both sides are the same DataFrame.
        columns = [col(name).alias(name) for name in df.columns]
        return (
            df.join(broadcast(grid), "cell")
            .select(*columns, tile_id, other_tile_ids.alias(f"{other_side}_tile"))
            .groupBy("cell", "query_tile", "member_tile")
        )

    def search_tile(query_tile, member_tile):
        if query_tile.num_rows and member_tile.num_rows:
            return find_top_k_matches(query_tile, member_tile, count)
        return pa.table({})

    cogrouped = group_by_tile(queries, "query", "member").cogroup(
        group_by_tile(members, "member", "query")
    )
    return cogrouped.applyInArrow(search_tile, _MATCHES)
