"""Tests for suffix arrays against a naive sort, and repeated passages against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import queries, substring_dedup, suffix_array, window_runs
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    collect_ids_and_texts,
    random_text,
    read_texts_by_id,
)


def brute_force_substring_dedup(rows, length):
    def hash_windows(data):
        return (hash(data[i : i + length]) for i in range(len(data) - length + 1))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window_hash for _, data in encoded for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_equals_brute_force(spark, rows, length):
    result_rows = substring_dedup.find_repeated_passages(
        documents(spark, rows), length
    ).collect()
    actual = [
        (*row[:2], [tuple(span) for span in row.spans], row.kept) for row in result_rows
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def test_difference_cover_generates_all_residues():
    period = suffix_array.PERIOD
    cover = suffix_array.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("letters", "unit", "repeats"),
    [(1, 1, 700), (2, 3000, 1), (3, 97, 30), (256, 5, 1)],
)
def test_concatenated_buckets_form_suffix_array(monkeypatch, letters, unit, repeats):
    monkeypatch.setattr(suffix_array, "BUCKET_SUFFIXES", 128)
    data = np.tile(
        np.random.default_rng(0).integers(letters, size=unit, dtype=np.uint8), repeats
    )
    buckets = suffix_array.SuffixSorter(data).buckets(np.arange(len(data)))
    expected = sorted(range(len(data)), key=lambda start: data[start:].tobytes())
    assert np.concatenate(list(buckets)).tolist() == expected


def test_query_matches_brute_force(spark, shop):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            read_texts_by_id(shop).items(), 400
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, shop).collect(), expected)


@pytest.mark.parametrize("length", [2, 14, 100])
def test_detects_frequent_passages_split_across_groups(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "RUNS_PER_GROUP", 24)
    monkeypatch.setattr(window_runs, "SHARD_BYTES", 30 * length)
    rng = random.Random(length)
    shared_text = random_text(25, 0)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    def sample_passage():
        return shared_text[rng.randrange(60) : rng.randrange(120, 200)]

    rows = [
        (i, generate_noise() + sample_passage() + generate_noise() + chr(0x4E00 + i))
        for i in range(150)
    ]
    rows += [
        (
            200 + i,
            generate_noise()
            + generate_noise()[:i] * (3 * length // i)
            + generate_noise(),
        )
        for i in range(1, 30)
    ]
    assert_equals_brute_force(spark, rows, length)


def test_duplicate_texts_are_searched_once(spark, as_if_large, monkeypatch):
    merge_spy = mock.Mock(wraps=substring_dedup._merged)
    monkeypatch.setattr(substring_dedup, "_merged", merge_spy)
    text = random_text(1000, 1)
    rows = [(i or None, text) for i in range(100)]
    rows += [
        (5, text),
        (5, random_text(80, 2)),
        (100, random_text(80, 3) + text[900:1400] + random_text(80, 4)),
    ]
    assert_equals_brute_force(spark, rows, 400)
    assert merge_spy.call_args.args[0].count() < 2 * len(rows)


def test_skips_suffix_sort_for_groups_of_identical_texts(monkeypatch):
    sorter_spy = mock.Mock(wraps=suffix_array.SuffixSorter)
    monkeypatch.setattr(suffix_array, "SuffixSorter", sorter_spy)
    runs = [(1, b"abcde"), (1, b"abcde"), (2, b"vwxyz"), (2, b"uwxyz")]
    rows = [
        {
            "doc": doc,
            "start": 0,
            "echo": 0,
            "group": group,
            "is_split": False,
            "data": data,
        }
        for doc, (group, data) in enumerate(runs)
    ]
    result_batches = window_runs.sort_shards([pa.RecordBatch.from_pylist(rows)], 4)
    actual = [
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    ]
    assert actual == [
        (0, 0, 5, None),
        (1, 0, 5, None),
        (2, 1, 5, None),
        (3, 1, 5, None),
    ]
    assert [call.args[0].tobytes() for call in sorter_spy.call_args_list] == [
        b"vwxyzuwxyz"
    ]


def test_handles_edge_case_rows(spark):
    first = random_text(100, 1).encode()
    second = random_text(100, 2).encode()
    long_text = random_text(40_000, 3)
    at_threshold = first.hex()[:400]
    below_threshold = second.hex()[:399]
    rows = [
        *[(1, None), (2, "")],
        *[
            (3, f"x{at_threshold}x"),
            (4, f"y{at_threshold}"),
            (5, f"x{below_threshold}x"),
            (6, f"y{below_threshold}"),
        ],
        *[
            (7, "a" * 400),
            (8, "b" * 401),
            (9, "c" * 300_000),
            (10, long_text),
            (11, long_text[-400:]),
        ],
        *[
            (12, long_text[:250]),
            (13, long_text[250:500]),
            (None, random_text(99, 4)),
            (None, random_text(99, 5)),
        ],
        *[(14, random_text(99, 6))] * 2,
    ]
    assert_equals_brute_force(spark, rows, 400)
    assert_equals_brute_force(spark, [], 400)


def test_drop_preserves_utf8_boundaries_and_other_columns(spark):
    rows = [
        (1, "aéshared textéb"),
        (2, "cũshared textüd"),
        (3, "shared text"),
        (4, None),
        (5, ""),
    ]
    result = substring_dedup.drop_repeated_passages(
        documents(spark, rows), min_bytes=10
    )
    assert_same_rows(
        collect_ids_and_texts(result), [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    )


def test_drop_with_word_threshold_matches_brute_force(spark):
    rng, length, min_words = random.Random(0), 20, 5
    fragments = ["a", "b", "c", "ab", "cab", "abcabca", " ", " ", " ", "\n", " \t"]
    shared_text = "".join(rng.choices(fragments, k=600))

    def sample_passage():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randrange(30)]

    rows = [(i or None, sample_passage() + sample_passage()) for i in range(60)]
    rows += [
        (60, "x x x x x x"),
        (61, "y y y y y"),
        (62, ""),
        *[(63, " p q r s t ")] * 2,
    ]
    substrings = [
        (row_index, start, text[start:end])
        for row_index, (_, text) in enumerate(rows)
        for end in range(len(text) + 1)
        for start in range(end)
        if end - start >= length or len(text[start:end].split()) >= min_words
    ]
    counts = Counter(substring for *_, substring in substrings)
    removed_positions = {
        (row_index, offset + i)
        for row_index, offset, s in substrings
        if counts[s] > 1
        for i in range(len(s))
    }
    expected = []
    for row_index, (doc_id, text) in enumerate(rows):
        retained_text = "".join(
            char
            for i, char in enumerate(text)
            if (row_index, i) not in removed_positions
        )
        if retained_text or not text:
            expected.append((doc_id, retained_text))
    result = substring_dedup.drop_repeated_passages(
        documents(spark, rows), length, min_words
    )
    assert_same_rows(collect_ids_and_texts(result), expected)
