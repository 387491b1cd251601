"""Tests for near-duplicate detection, compared against a brute-force pairwise reference."""

import itertools
import random
from unittest import mock

import numpy as np
import pytest

from shelfscope.llm import near_dedup, queries, queries_sql, set_sketch
from shelfscope.llm.near_pairs import NearDedupSettings
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, collect_ids_and_texts, random_text


def brute_force_near_dedup(rows, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    group_by_row = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and j not in group_by_row[i]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = group_by_row[i] | group_by_row[j]
            group_by_row = [
                merged if k in merged else group for k, group in enumerate(group_by_row)
            ]
    for (doc_id, _), shingles, group in zip(
        rows, shingle_sets, group_by_row, strict=True
    ):
        canonical_id = min(
            (rows[k][0] for k in group if rows[k][0] is not None), default=None
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["one", "two"])
    return " ".join(words)


def sketches_of(*sets):
    row_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return set_sketch.build_sketches(row_indices, np.concatenate(sets), len(sets), 4096)


def test_query_matches_sql(spark, shop):
    result = queries.near_duplicates(spark, shop)
    assert_matches_sql(result, shop, queries_sql.NEAR_DUPLICATES)


@pytest.mark.parametrize(
    ("own", "other", "both"), [(1, 1, 2), (0, 300, 700), (9000, 5000, 6000)]
)
def test_sketches_merge_and_estimate_jaccard(own, other, both):
    elements = np.random.default_rng(0).integers(
        2**64, size=own + both + other, dtype=np.uint64
    )
    left, right, union = sketches_of(elements[: own + both], elements[own:], elements)
    assert np.array_equal(set_sketch.merge(left, right), union)
    sizes = np.array([own + both]), np.array([both + other])
    estimate = set_sketch.JointEstimate(left[None], right[None], *sizes)
    exact_jaccard = both / len(elements)
    assert estimate.most_likely()[0] == pytest.approx(exact_jaccard, abs=0.03)
    assert (
        estimate.may_reach(exact_jaccard)[0]
        and not estimate.may_reach(exact_jaccard + 0.1)[0]
    )


def test_tiled_comparison_finds_pairs_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 3)
    base_text = random_text(100, 1)
    window_words = random_text(300, 2).split()
    variants = [apply_random_edits(base_text, 3, seed) for seed in range(60)]
    texts = [
        *variants,
        *(
            apply_random_edits(variant, 2, seed)
            for seed, variant in enumerate(variants, 100)
        ),
        *(
            apply_random_edits(base_text, 1 + seed % 2, seed)
            for seed in range(200, 300)
        ),
        *(" ".join(window_words[start : start + 49]) for start in range(0, 250, 5)),
    ]
    rows = list(enumerate(texts))
    # With one register per LSH band, nearly all documents hash to the same few buckets.
    settings = NearDedupSettings(bands=12, band_registers=1)
    actual = near_dedup.near_duplicate_groups(
        documents(spark, rows), settings
    ).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows))


def test_shared_passage_sends_few_rows_to_tiled_comparison(
    spark, as_if_large, monkeypatch
):
    tiles_spy = mock.Mock(wraps=near_dedup._tiles)
    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    rows = [(i, f"{random_text(70, 0)} {random_text(20, i)}") for i in range(1, 400)]
    rows += [(-doc_id, text + " more") for doc_id, text in rows[:50]]
    actual = near_dedup.near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows))
    assert tiles_spy.call_args.args[0].count() < len(rows)


@pytest.mark.parametrize("words", [150, 175])
def test_candidate_pair_count_stays_linear_for_large_group(spark, monkeypatch, words):
    verify_spy = mock.Mock(wraps=near_dedup._links_among)
    monkeypatch.setattr(near_dedup, "_links_among", verify_spy)
    rows = [
        (seed, apply_random_edits(random_text(words, 1), 2, seed))
        for seed in range(800)
    ]
    actual = near_dedup.near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows))
    tile_pair_count = sum(
        call.args[0].count() for call in verify_spy.call_args_list[1:]
    )
    assert tile_pair_count < 15 * len(rows)


def test_handles_edge_case_rows(spark):
    long_text = random_text(100_000, 3)
    rows = [
        *[(1, None), (2, ""), (3, " \t"), (4, "A b"), (5, "a\x0bB\r\n"), (None, "a b")],
        *[
            (6, "a b c"),
            (6, "a b c"),
            (7, "É"),
            (8, "é"),
            (9, "a\u00a0b"),
            (None, "alone"),
        ],
        (10, "a b c d e f g h"),
        *[
            (11, "a b c d e f g h i"),
            (12, long_text),
            (13, apply_random_edits(long_text, 900, 0)),
            (14, long_text[:400_000]),
        ],
    ]
    expected = list(brute_force_near_dedup(rows))
    docs = documents(spark, rows)
    assert_same_rows(near_dedup.near_duplicate_groups(docs).collect(), expected)
    expected_deduplicated = [
        row for row, assignment in zip(rows, expected, strict=True) if assignment[3]
    ]
    assert_same_rows(
        collect_ids_and_texts(near_dedup.drop_near_duplicates(docs)),
        expected_deduplicated,
    )


def test_handles_empty_table(spark):
    assert (
        collect_ids_and_texts(near_dedup.drop_near_duplicates(documents(spark, [])))
        == []
    )
