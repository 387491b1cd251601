"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

Texts with a matching band share a bucket. Candidate pairs are filtered by a likelihood estimate
from their sketches, then verified on their full shingle sets. Buckets are never capped or expanded
into all pairs:

1. Deduplicate identical texts into a single vertex.
2. Compare each bucket member with the bucket's pivot, which connects most groups.
3. Re-bucket members of buckets that still span multiple components by their rarest shingles (prefix
   filtering). This loses no links, but separates texts that only share a passage or a template.
4. Within those buckets, compare members of different components in tiles of bounded size, pruning
   most pairs with an exact similarity bound. Verify only each member's closest candidate first,
   and the remaining candidates only if their components are still disconnected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfscope.llm import near_pairs
from shelfscope.llm.bloom import bloom_filter_join
from shelfscope.llm.frames import (
    document_key,
    materialize_in_small_batches,
    repartition_if_small,
    text_or_empty,
    with_group_aggregates,
)
from shelfscope.llm.near_pairs import NearDedupSettings
from shelfscope.llm.set_sketch import REGISTER
from shelfscope.operators.components import EDGES_PER_PIECE, connected_components
from shelfscope.operators.joins import skew_join
from shelfscope.workspace import materialize

# Approximate maximum number of probes, and of targets, per tile.
TILE_SIDE = 1024
_PAIRS = "src long, dst long"


def near_duplicate_groups(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept.
    Null texts and texts without words have no shingles or links. Links depend only on the text.
    ``component_id`` is null only if all ids in the component are null. Identical rows get the same
    result.
    """
    return _assign_duplicate_groups(docs, settings).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the original rows that ``near_duplicate_groups`` marks as kept."""
    duplicate_keys = (
        _assign_duplicate_groups(docs, settings).filter(~col("kept")).select("key")
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return bloom_filter_join(rows, duplicate_keys, "key", "left_anti").select("row.*")


def _assign_duplicate_groups(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    rows = repartition_if_small(docs).select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    sketches = materialize_in_small_batches(
        rows.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
            partial(near_pairs.sketch_texts, settings=settings),
            "key struct<doc_id:long,hash:long>, digest binary, size long, registers binary",
        )
    )
    non_empty = sketches.filter(col("size") > 0)
    representative = F.min(struct("key", "size", "registers")).alias("one")
    deduplicated = non_empty.groupBy("digest").agg(representative)
    vertex_id = monotonically_increasing_id().alias("vertex")
    vertices = materialize(deduplicated.select(vertex_id, "digest", "one.*"))

    labelled = _with_label(vertices, _find_components(vertices, rows, settings))
    aggregates = {"smallest": F.min("key.doc_id")}
    components = with_group_aggregates(labelled, "label", col("vertex"), aggregates)
    doc_id = col("key.doc_id")
    component_id = coalesce("smallest", doc_id)
    sizes = sketches.select("key", "digest", col("size").alias("n_shingles"), doc_id)
    return skew_join(
        sizes, components.select("digest", "smallest"), "digest", "left"
    ).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def _find_components(
    vertices: DataFrame, rows: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the connected component ``label`` of every linked ``vertex``."""
    members = _assign_buckets(vertices, settings)
    bucketed = vertices.join(members.select("vertex").distinct(), "vertex").drop(
        "digest"
    )
    details = materialize(
        bloom_filter_join(rows, bucketed, "key").dropDuplicates(["key"])
    )

    non_pivots = members.filter(col("vertex") != col("pivot"))
    links = _links_among(non_pivots.select("pivot", "vertex"), details, settings)
    labels = _labels(links)

    unresolved = _with_bucket_aggregates(_with_label(non_pivots, labels)).select(
        "vertex", "label"
    )
    unresolved_docs = details.select("vertex", "size", "text").join(
        unresolved.distinct(), "vertex"
    )
    hashed = materialize_in_small_batches(
        unresolved_docs.mapInArrow(
            partial(near_pairs.hash_shingles, settings=settings),
            "vertex long, size long, label long, shingles array<long>, parities binary",
        )
    )
    candidates = _rare_shingle_buckets(hashed.drop("parities"), settings)
    for closest_only in (True, False):
        candidates = _filter_candidate_members(candidates, settings)
        candidate_pairs = materialize_in_small_batches(
            _tiles(candidates, hashed.select("vertex", "parities")).mapInArrow(
                partial(
                    near_pairs.pairs_in_tiles,
                    settings=settings,
                    closest_only=closest_only,
                ),
                f"{_PAIRS}, has_more boolean",
            )
        )
        if candidate_pairs.isEmpty():
            break
        new_links = _links_among(candidate_pairs.drop("has_more"), details, settings)
        if not new_links.isEmpty():
            links = links.union(new_links)
            labels = _labels(links)
        if candidate_pairs.filter("has_more").isEmpty():
            break
        candidates = _with_label(
            candidates.select("vertex", "bucket", "size", "reach"), labels
        )
    return labels


def _assign_buckets(vertices: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``bucket``, ``vertex`` and ``pivot`` for each member of a non-singleton LSH bucket."""
    width = settings.band_registers * REGISTER.itemsize
    bands = vertices.withColumn(
        "band", explode(sequence(lit(0), lit(settings.bands - 1)))
    )
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    entries = bands.select("vertex", bucket.alias("bucket"))
    counts = entries.groupBy("bucket").agg(
        F.min("vertex").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = materialize(counts.filter(col("n") > 1).drop("n"))
    return materialize(skew_join(entries, shared_buckets, "bucket"))


def _links_among(
    pairs: DataFrame, details: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the distinct vertex pairs that pass the sketch estimate and exact verification."""
    num_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_pairs = pairs.toDF("src", "dst").distinct()
    salted = materialize(
        distinct_pairs.withColumn("salt", pmod(xxhash64("dst"), num_salts))
    )
    payloads = details.select("vertex", struct("size", "registers", "text"))
    # A pivot can be a heavily skewed join key. Replicate its text once per salt used by its pairs.
    left = (
        salted.select("src", "salt")
        .distinct()
        .join(payloads.toDF("src", "left"), "src")
    )
    joined = salted.join(payloads.toDF("dst", "right"), "dst").join(
        left, ["src", "salt"]
    )
    verify = partial(near_pairs.linked_pairs, settings=settings)
    return materialize_in_small_batches(joined.mapInArrow(verify, _PAIRS))


def _labels(links: DataFrame) -> DataFrame:
    """Compute connected component labels.

    Verification leaves small partitions; coalescing them makes graph contraction more effective.
    """
    return connected_components(links.coalesce(links.count() // EDGES_PER_PIECE + 1))


def _with_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "vertex", "left").withColumn(
        "label", coalesce("label", "vertex")
    )


def _with_bucket_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep members of buckets that span multiple components, and add per-bucket aggregates."""
    is_mixed = F.min("label") != F.max("label")
    return with_group_aggregates(
        members, "bucket", col("vertex"), aggregates, having=is_mixed
    )


def _rare_shingle_buckets(hashed: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Assign a ``bucket`` for each shingle that could be the rarest one shared by a linked pair.

    ``reach`` is an upper bound on the pair's overlap: that shingle plus all more frequent ones.
    """
    shingles = hashed.withColumn("bucket", explode("shingles")).drop("shingles")
    by_frequency = Window.partitionBy("vertex").orderBy(desc("frequency"), "bucket")
    frequencies = _with_bucket_aggregates(shingles, frequency=count("*"))
    ranked = frequencies.withColumn("reach", row_number().over(by_frequency)).drop(
        "frequency"
    )
    size, max_overlap = col("size"), col("reach")
    return materialize(ranked.filter(settings.is_link(max_overlap, size, max_overlap)))


def _filter_candidate_members(
    prefixes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Keep members that may link across components, and add each bucket's ``major`` component."""
    size, max_overlap = col("size"), col("reach")
    # If one component has a majority of a bucket's members, its label is the median.
    median_label = percentile_approx("label", 0.5, 100)
    with_stats = _with_bucket_aggregates(
        prefixes, least_size=F.min(size), major=median_label
    )
    return materialize(
        with_stats.filter(settings.is_link(max_overlap, size, col("least_size")))
    )


def _tiles(members: DataFrame, parities: DataFrame) -> DataFrame:
    """Split buckets into tiles of ``probes`` and ``targets`` covering all cross-component pairs.

    Members of the ``major`` component are only targets, so they are never compared with each other.
    """
    vertex_hash = xxhash64("vertex")
    is_major = col("label") == col("major")
    with_grid = _with_bucket_aggregates(
        members,
        rows=ceil(count_if(~is_major) / TILE_SIDE),
        columns=ceil(count("*") / TILE_SIDE),
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probes")
        )

    probe_row = pmod(vertex_hash, "rows")
    target_column = pmod(vertex_hash, "columns")
    rows, columns = (sequence(lit(0), col(axis) - 1) for axis in ("rows", "columns"))
    target_tiles = transform(rows, lambda row: assign_tile(row, target_column, False))
    probe_tiles = transform(
        columns, lambda column: assign_tile(probe_row, column, True)
    )
    assignments = when(is_major, target_tiles).otherwise(
        concat(target_tiles, probe_tiles)
    )
    order = when(is_major, -1).otherwise(col("label")).alias("order")
    member = struct("vertex", "size", "reach", "parities", order).alias("member")
    tiled = with_grid.join(parities, "vertex").select(
        "bucket", member, inline(assignments)
    )
    return tiled.groupBy("bucket", "row", "column").agg(
        collect_list(when(col("probes"), col("member"))).alias("probes"),
        collect_list(when(~col("probes"), col("member"))).alias("targets"),
    )
