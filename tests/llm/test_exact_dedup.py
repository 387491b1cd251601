"""Tests for exact deduplication, compared against a plain group-by reference."""

import hashlib

import pytest
from pyspark.sql.functions import xxhash64

from shelfscope.llm import queries, queries_sql
from shelfscope.llm.bloom import BloomFilter
from shelfscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, collect_ids_and_texts

LONG_TEXT = "x" * 1_000_000
ROWS = [
    *[(1, "a"), (2, "A"), (3, "a "), (4, "a"), (4, "a"), (None, "a")],
    *[
        (5, None),
        (6, ""),
        (7, LONG_TEXT),
        (8, LONG_TEXT),
        (9, LONG_TEXT + "y"),
        (None, "é"),
    ],
]


def test_query_matches_sql_without_python_udfs(spark, shop):
    result = queries.exact_duplicates(spark, shop)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    assert_matches_sql(result, shop, queries_sql.EXACT_DUPLICATES)


@pytest.mark.parametrize("words", [1, 2**20])
def test_handles_edge_cases_even_with_saturated_bloom_filter(spark, words):
    expected = []
    for doc_id, text in ROWS:
        group_doc_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in group_doc_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_doc_ids), doc_id == canonical_id, digest)
        )
    docs = documents(spark, ROWS)
    assert_same_rows(exact_duplicate_groups(docs, words).collect(), expected)
    expected_deduplicated = [
        (2, "A"),
        (3, "a "),
        (4, "a"),
        (6, ""),
        (8, LONG_TEXT),
        (9, LONG_TEXT + "y"),
        (None, "é"),
    ]
    assert_same_rows(
        collect_ids_and_texts(drop_exact_duplicates(docs, words)), expected_deduplicated
    )


def test_handles_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
    assert collect_ids_and_texts(drop_exact_duplicates(documents(spark, []))) == []


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(50_000).union(spark.range(1000))
    key = xxhash64("id")
    unique_df, candidates_df = BloomFilter.of_repeats(df, key).split(df, key)
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)
    assert candidates_df.filter("id < 1000").count() == 2000
    assert unique_df.count() > 0.98 * 49_000
