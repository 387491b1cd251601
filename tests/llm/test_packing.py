"""Tests for token pieces against the reference tokenizer, and sequence packing against its lower bound."""

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import queries, word_cache
from shelfscope.llm.bin_evolution import Island
from shelfscope.llm.packing import PackingSettings, assemble_sequences, pack_pieces
from shelfscope.llm.token_pieces import tokenize_into_pieces
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, random_text, read_texts_by_id

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_path():
    return word_cache.get_tokenizer_path(queries.BYTE_TOKENIZER)


def expected_pieces(path, rows, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def group_and_check_sequences(rows, capacity):
    """Group rows by sequence, checking for gaps and capacity overflow."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset == 0 or row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def test_query_packs_all_pieces_near_lower_bound(spark, shop, tokenizer_path):
    rows = queries.packed_pieces(spark, shop).collect()
    expected = expected_pieces(tokenizer_path, read_texts_by_id(shop).items(), 2048)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        len(group_and_check_sequences(rows, 2048))
        <= sum(row.length for row in rows) / 2048 + 2
    )


@pytest.mark.parametrize(
    "normalizer", [None, {"type": "Strip", "strip_left": True, "strip_right": True}]
)
def test_token_ids_match_tokenizer_on_edge_cases(
    spark, tmp_path, tokenizer_path, monkeypatch, normalizer
):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 50)
    path = tmp_path / "tokenizer.json"
    with open(tokenizer_path, encoding="utf-8") as file:
        path.write_text(json.dumps(json.load(file) | {"normalizer": normalizer}))
    rng = random.Random(3)
    fragments = [
        *"    \n\t\u00a0\u2003\u3000\x85\x1c\0aé語😀1!<",
        "'s",
        "'",
        "the",
        "<|endoftext|>",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(2000)]
    rows += [
        (None, "a"),
        (None, "a"),
        (-1, None),
        (-2, " a" * 15),
        (-3, random_text(30_000, 0)),
    ]
    actual = tokenize_into_pieces(
        documents(spark, rows), str(path), capacity=16
    ).collect()
    assert_same_rows(actual, expected_pieces(str(path), rows, 16))


def test_evolutionary_packing_beats_best_fit_decreasing(spark):
    rng, lengths = random.Random(5), []
    for _ in range(40):
        first = rng.randrange(380, 490)
        second = rng.randrange(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    island = Island(np.array(lengths), 1000, np.random.default_rng(0))
    assert island.fewest_possible == 40

    pieces_df = create_local_dataframe(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECE_SCHEMA
    )
    settings = PackingSettings(capacity=1000, children=300)
    first, second = (
        {
            frozenset(row.doc_id for row in rows)
            for rows in group_and_check_sequences(packed_df.collect(), 1000)
        }
        for packed_df in (
            pack_pieces(pieces_df, settings),
            pack_pieces(pieces_df.repartition(5), settings),
        )
    )
    assert first == second
    assert len(first) <= 43 < island.founder(disorder=0).max() + 1


def test_packs_edge_case_pieces_across_many_shards(spark):
    rows = [(i, 0, i % 12) for i in range(500)] + [
        (None, None, 3),
        (7, 0, 7),
        (8, 1, None),
    ] * 50
    settings = PackingSettings(capacity=10, pieces_per_shard=40)
    packed_rows = pack_pieces(
        create_local_dataframe(spark, rows, PIECE_SCHEMA), settings
    ).collect()
    assert_same_rows([row[:3] for row in packed_rows], rows)
    assert group_and_check_sequences(packed_rows, 10)


@pytest.mark.parametrize("count", [0, 30])
def test_assembled_sequences_preserve_token_ids(spark, tokenizer_path, count):
    rows = [(i, random_text(1 + i % 5, i)) for i in range(count)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_path, capacity=64
    )
    actual = {}
    for row in assemble_sequences(
        pack_pieces(pieces_df, PackingSettings(capacity=64))
    ).collect():
        segments = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual |= {
            doc_id: token_ids.tobytes()
            for doc_id, token_ids in zip(row.doc_ids, segments, strict=True)
        }
    assert actual == {
        piece[0]: piece[4] for piece in expected_pieces(tokenizer_path, rows, 64)
    }
