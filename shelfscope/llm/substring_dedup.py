"""Exact substring deduplication: remove every long repeated passage (Lee et al., 2022).

A single suffix array would be several times the size of the corpus. Instead, windows are sharded
by a content-based key so that identical windows are co-located, and each shard gets its own suffix
array. Windows with a unique key cannot be duplicates and are not shuffled. Keys only determine
partitioning; within a shard, windows are compared byte by byte. Texts with the same SHA-256 are
full duplicates, so only one representative is searched.

Hot keys are salted into multiple groups. Each group's distinct windows are reprocessed with more
selective keys until no key needs salting.
"""

from __future__ import annotations

import itertools
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfscope.llm import window_runs
from shelfscope.llm.bloom import BloomFilter, bloom_filter_join
from shelfscope.llm.frames import (
    document_key,
    materialize_in_small_batches,
    repartition_if_small,
    text_or_empty,
    with_group_aggregates,
)
from shelfscope.llm.short_passages import find_repeated_short_passages
from shelfscope.operators.joins import skew_join
from shelfscope.operators.reshape import with_pushdown_barrier, union_all
from shelfscope.workspace import materialize

MIN_BYTES = 400
RUNS_PER_GROUP = 256
# Each iteration divides the number of candidate substrings per key by this, making them longer.
_SHARPENING = 16
_MAX_CHOICES = 256
# Shared keys quickly populate every word of the Bloom filter, so this is the broadcast size.
_KEY_FILTER_WORDS = 2**19
_DOC = "struct<doc_id:long,hash:long>"


def find_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    at another position, in the same row or a different one. All occurrences are removed. Spans are
    maximal, with a zero-based ``start`` and an exclusive ``end``. Null text is treated as empty,
    ids do not affect matching, and the entire text of a duplicate row counts as repeated.
    """
    annotated = _with_spans(
        docs, struct("doc_id", text_or_empty().alias("text")), min_bytes
    )
    data = col("row.text").cast("binary")
    cleaned_bytes = _remove_spans(when(size("spans") > 0, data), whole_characters=False)
    return annotated.select(
        "row.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        "spans",
        coalesce(cleaned_bytes, data).alias("kept"),
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows that become empty as a result.

    Partially removed characters are dropped entirely. Other texts, including null and empty ones,
    and all other columns are unchanged. If ``min_words`` is set, repeated strings of that many
    words (split on ASCII whitespace) are also removed, regardless of byte length.
    """
    annotated = _with_spans(docs, struct("*"), min_bytes, min_words)
    has_spans = size("spans") > 0
    cleaned_bytes = _remove_spans(
        when(has_spans, col("row.text").cast("binary")), whole_characters=True
    )
    cleaned_docs = with_pushdown_barrier(
        annotated, {"rest": cleaned_bytes.cast("string")}
    )
    row = col("row").withField("text", coalesce("rest", "row.text"))
    return (
        cleaned_docs.filter(~col("rest").eqNullSafe(""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, row: Column, length: int, words: int | None = None
) -> DataFrame:
    if length < 2:
        raise ValueError("A repeated passage has two bytes or more.")
    keyed_docs = docs.select(document_key().alias("doc"), row.alias("row"))
    short_spans = (
        [] if words is None else [find_repeated_short_passages(docs, words, length)]
    )
    spans = union_all([_find_repeated_spans(docs, length), *short_spans])
    annotated = bloom_filter_join(keyed_docs, _merged(spans), "doc", "left")
    return annotated.withColumn("spans", coalesce("spans", array()))


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping repeated spans as ``doc``, ``start`` and ``end`` rows."""
    data = text_or_empty().cast("binary")
    pending = (
        repartition_if_small(docs)
        .filter(F.length(data) >= length)
        .select(
            document_key().alias("doc"),
            lit(0).cast("long").alias("start"),
            F.length(data).cast("long").alias("end"),
            data.alias("data"),
        )
    )
    duplicates = _find_duplicate_texts(pending)
    search_texts = bloom_filter_join(
        pending, duplicates.filter("is_spare").select("doc"), "doc", "left_anti"
    )
    span_dfs = [duplicates.drop("is_spare")]
    choices = min(_MAX_CHOICES, 2 * length // 3)
    for seed in itertools.count():
        runs = _with_text(
            _find_candidate_runs(search_texts, length, choices, seed), pending, length
        )
        shards = runs.repartition("group").sortWithinPartitions("group")
        shard_results = materialize_in_small_batches(
            shards.mapInArrow(
                partial(window_runs.sort_shards, length=length),
                f"doc {_DOC}, start long, end long, data binary",
            )
        )
        span_dfs.append(shard_results.filter(isnull("data")).drop("data"))
        search_texts = pending = shard_results.filter(isnotnull("data"))
        choices = max(1, choices // _SHARPENING)
        if pending.isEmpty():
            return union_all(span_dfs)


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return duplicate texts as spans, with ``is_spare`` set on all but a text's first ``doc``."""
    doc = col("doc")
    digest = unhex(sha2("data", 256)).alias("digest")
    digests = materialize(texts.select(doc, "start", "end", digest))
    duplicates = with_group_aggregates(
        digests, "digest", doc, {"first": F.min(doc)}, count("*") > 1
    )
    return materialize(
        duplicates.select(doc, "start", "end", (doc != col("first")).alias("is_spare"))
    )


def _select_sources(texts: DataFrame) -> DataFrame:
    return texts.select(struct("doc", "start", "end").alias("source"), "data")


def _find_candidate_runs(
    texts: DataFrame, length: int, choices: int, seed: int
) -> DataFrame:
    """Collect ``runs`` with a repeated key per ``source``, each with a bounded-size ``group``."""
    source_runs = materialize_in_small_batches(
        _select_sources(texts).mapInArrow(
            partial(window_runs.find_runs, length=length, choices=choices, seed=seed),
            f"source struct<doc:{_DOC},start:long,end:long>,"
            " runs array<struct<key:long,at:int,windows:int,echo:int>>",
        )
    )
    runs = source_runs.select("source", inline_outer("runs"))
    key_counts = runs.groupBy("key").agg(
        count("*").alias("runs"), F.max("echo").alias("echo")
    )
    shared_keys = key_counts.filter((col("runs") > 1) | (col("echo") > 0))
    num_groups = ceil(col("runs") / RUNS_PER_GROUP).alias("groups")
    group_counts = materialize(shared_keys.select("key", num_groups))
    key_hash = xxhash64("key")
    _, candidates = BloomFilter.of(group_counts, key_hash, _KEY_FILTER_WORDS).split(
        runs, key_hash
    )

    salt = pmod(xxhash64("source", "at", lit(seed)), "groups")
    group = xxhash64("key", salt).alias("group")
    is_split = (col("groups") > 1).alias("is_split")
    run = struct("at", "windows", "echo", group, is_split)
    return (
        skew_join(candidates, group_counts, "key")
        .groupBy("source")
        .agg(collect_set(run).alias("runs"))
    )


def _with_text(candidate_runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Return one row per candidate run, with its bytes attached."""
    return bloom_filter_join(
        _select_sources(texts), candidate_runs, "source"
    ).mapInArrow(
        partial(window_runs.attach_text, length=length),
        f"doc {_DOC}, start long, echo int, group long, is_split boolean, data binary",
    )


def _merged(stretches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = stretches.withColumn(
        "opens", coalesce(prev_max_end < col("start"), lit(True))
    )
    numbered = flagged.withColumn("number", count_if("opens").over(doc_window))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = numbered.groupBy("doc", "number").agg(span.alias("span"))
    return spans.groupBy("doc").agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(data: Column, whole_characters: bool) -> Column:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        parts = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        cleaned_texts = [
            remove_from_text(text, spans) if spans else text for text, spans in rows
        ]
        return pa.array(cleaned_texts, pa.binary())

    return arrow_udf(remove_from_batch, "binary")(data, "spans")
