"""Two-pass exact deduplication using only built-in DataFrame functions.

The first pass builds a Bloom filter of potentially duplicated hashes. In the second, only rows that
match the filter are shuffled and grouped by SHA-256; all other rows bypass the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    xxhash64,
)

from shelfscope.llm.bloom import MAX_FILTER_WORDS, BloomFilter
from shelfscope.llm.frames import text_or_empty, with_group_aggregates
from shelfscope.workspace import materialize


def exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared verbatim, treating null as empty. Each group keeps its largest ``doc_id``,
    with null ids last. Identical rows all count towards ``group_size`` and get the same ``kept``.
    """
    digests = materialize(
        docs.select("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    key = xxhash64("text_sha256")
    doc_id = col("doc_id")
    unique, candidates = BloomFilter.of_repeats(digests, key, max_filter_words).split(
        digests, key
    )

    aggregates = {"keep_id": F.max(doc_id), "group_size": count("*")}
    grouped = with_group_aggregates(candidates, "text_sha256", doc_id, aggregates)
    singletons = unique.withColumns({"keep_id": doc_id, "group_size": lit(1)})
    is_kept = doc_id.eqNullSafe(col("keep_id")).alias("kept")
    return grouped.unionByName(singletons).select(
        "doc_id", *aggregates, is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id`` (null ids last).

    Null text is treated as empty. Exactly one copy of identical rows is kept.
    """
    rows = docs.select(struct("*").alias("row"))
    text = coalesce("row.text", lit(""))
    key = xxhash64(text)
    unique, candidates = BloomFilter.of_repeats(rows, key, max_filter_words).split(
        rows, key
    )
    max_id_row = max_by("row", struct("row.doc_id")).alias("row")
    deduplicated = candidates.groupBy(sha2(text, 256)).agg(max_id_row).select("row")
    return unique.union(deduplicated).select("row.*")
