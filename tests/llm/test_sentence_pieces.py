"""Tests that token IDs match the SentencePiece library and round-trip exactly."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelfscope.llm import queries
from shelfscope.llm.piece_lattice import compute_exit_states
from shelfscope.llm.sentence_pieces import decode_pieces, encode_pieces
from shelfscope.llm.word_cache import get_tokenizer_path
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, random_text, read_texts_by_id

# Appending this protobuf field to a serialized model sets its type to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(10)
    fragments = [
        *"  \n\r\t\0é語😀①▁",
        " " * 20,
        "=" * 9,
        "inter",
        "national",
        "ization",
        "the",
        "<s>",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(120)]
    no_word_boundary_rows = [
        (-1, "a" * 1001),
        (-2, " " * 300),
        (-3, random_text(500, 0).replace(" ", "")),
    ]
    return [
        *rows,
        *no_word_boundary_rows,
        (-4, None),
        rows[99],
        (None, rows[50][1]),
        (None, rows[60][1]),
    ]


def test_query_matches_sentencepiece_and_round_trips(spark, shop, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    texts = read_texts_by_id(shop)
    rows = queries.piece_round_trip(spark, shop).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip for row in rows) and any(row.n_chunks > 1 for row in rows)


@pytest.mark.parametrize("chunk_chars", [17, 64, 100_000])
def test_chunk_boundaries_do_not_affect_token_ids(
    spark, model_path, odd_rows, chunk_chars
):
    processor = SentencePieceProcessor(model_file=model_path)
    result = encode_pieces(documents(spark, odd_rows), model_path, chunk_chars)
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in odd_rows]
    assert_same_rows(result.select("doc_id", "ids").collect(), expected)


def test_unigram_encoding_finds_optimal_path(spark, model_path, odd_rows, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(model_path).read_bytes() + UNIGRAM_TYPE_OVERRIDE)
    processor = SentencePieceProcessor(model_file=str(path))
    texts = dict(odd_rows[:123])
    docs = documents(spark, list(texts.items()))
    chunked_ids, unchunked_ids = (
        dict(
            encode_pieces(docs, str(path), chunk_chars)
            .select("doc_id", "ids")
            .collect()
        )
        for chunk_chars in (20, 100_000)
    )

    def score_path(token_ids):
        return sum(map(processor.get_score, token_ids))

    for doc_id, text in texts.items():
        # SentencePiece sums scores in single precision, so its path can be slightly suboptimal.
        assert (
            score_path(chunked_ids[doc_id])
            == score_path(unchunked_ids[doc_id])
            >= score_path(processor.encode(text))
        )
        assert processor.decode(chunked_ids[doc_id]) == processor.decode(
            processor.encode(text)
        )


@pytest.mark.parametrize("chunks", [1, 2, 5, 6])
def test_scan_finds_optimal_state_sequence(chunks):
    state_counts = [2, 3, 1, 4, 2, 3, 2][: chunks + 1]
    rng = np.random.default_rng(chunks)
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(state_counts)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(
                matrices, itertools.pairwise(states), strict=True
            )
        )

    assert compute_exit_states(matrices) == list(
        max(itertools.product(*map(range, state_counts)), key=score_path)[1:]
    )


def test_decodes_edge_case_token_ids(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    valid_id_lists = [[], [1, *processor.encode(" a  b"), 2], [0, 264], [229, 28708]]
    expected = [*map(processor.decode, valid_id_lists), "", processor.decode([0, 0, 0])]
    id_lists = [*valid_id_lists, None, [None, -5, 10**6]]
    ids_df = create_local_dataframe(
        spark, [(token_ids,) for token_ids in id_lists], "ids array<int>"
    )
    decoded = ids_df.select(decode_pieces(spark, "ids", model_path)).collect()
    assert [text for (text,) in decoded] == expected


def test_handles_empty_table(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
