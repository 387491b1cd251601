"""Tests for the quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfscope.llm import quality, queries
from shelfscope.llm.additive_model import BoostingSettings, fit_additive_model
from shelfscope.llm.text_features import FEATURES, extract_features
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, collect_ids_and_texts, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, shop):
    labels = dict(
        queries.read_table(spark, shop, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.quality_scores(spark, shop).collect()
    assert len(rows) == queries.read_table(spark, shop, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, shop, tmp_path):
    docs, labels = (
        queries.read_table(spark, shop, name) for name in ("documents", "labels")
    )
    flipped_label = when(quality.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model = queries.train_quality_model(spark, docs, shop)
    retrained_model = queries.train_quality_model(
        spark, docs.repartition(5), str(tmp_path)
    )
    assert baseline_model.tables.keys() == retrained_model.tables.keys()
    assert all(
        np.array_equal(table, retrained_model.tables[term])
        for term, table in baseline_model.tables.items()
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def evaluate_accuracy(pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingSettings(pairs=pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)][:pairs]
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    assert evaluate_accuracy(pairs=0) < 0.6 and evaluate_accuracy(pairs=1) > 0.95


def test_features_match_hand_computed_values():
    empty_features, text_features, null_features = extract_features(
        pa.array(["", "Go go go.\nA1 #\nA1 #", None])
    )
    assert not empty_features.any() and not null_features.any()
    expected = {
        "capitals": 3 / 19,
        "symbols": 2 / 19,
        "words": 7,
        "distinct_words": 5 / 7,
        "top_word": 2 / 7,
        "repeated_word_pairs": 1 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_handles_edge_cases_and_limits_training_rows(spark, monkeypatch):
    high_quality_rows = [(i, random_text(40 + i, i)) for i in range(100)]
    # The low-quality documents are synthetic.
    low_quality_rows = [(i, "$$$ " * (i - 110) or None) for i in range(100, 200)]
    labels = [
        *((i, int(i < 100)) for i in range(300)),
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
    ]
    unlabelled_rows = [
        high_quality_rows[0],
        (None, random_text(50, 0)),
        (500, random_text(100_000, 0)),
    ]
    docs = documents(spark, high_quality_rows + low_quality_rows + unlabelled_rows)
    training_sizes = []

    def fit_spy(features, *args):
        training_sizes.append(len(features))
        return fit_additive_model(features, *args)

    monkeypatch.setattr(quality, "fit_additive_model", fit_spy)
    model = quality.fit_quality_model(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA), 150
    )
    assert training_sizes == [150]
    assert_same_rows(
        collect_ids_and_texts(quality.drop_low_quality(docs, model)),
        high_quality_rows + unlabelled_rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, "word"), (2, None)]])
def test_accepts_all_documents_when_trained_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = quality.fit_quality_model(
        docs, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert_same_rows(
        quality.score_documents(docs, model).collect(), [(i, 0.5, 1) for i, _ in rows]
    )
