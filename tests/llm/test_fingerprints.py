"""Tests that fingerprint collision rates match the generalised Jaccard similarity."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, collect_list

from shelfscope.llm.fingerprints import (
    SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    fingerprint_similarity,
)
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, random_text

WEIGHTS = {
    "scaled": ([1.0] * 6, [3.0] * 6),
    "fractions": ([0.1, 0.5, 0.02, 0.3], [0.2, 0.1, 0.02, 0.6]),
    "one heavy term": ([500.0, 1.0, 1.0], [400.0, 30.0, 0.0]),
    "sets": ([1.0, 1.0, 1.0, 0.0], [0.0, 1.0, 1.0, 1.0]),
    "disjoint": ([2.0, 0.0], [0.0, 2.0]),
}


def test_collision_rates_match_weighted_jaccard(spark):
    trials = 400
    rows = [
        (case, trial, side, f"{trial}-{term}", weight)
        for case, weight_pair in WEIGHTS.items()
        for trial in range(trials)
        for side, weights in enumerate(weight_pair)
        for term, weight in enumerate([*weights, None, math.nan, -1.0])
    ]
    terms_df = create_local_dataframe(
        spark, rows, "case string, trial int, side int, term string, weight double"
    )
    fingerprints_df = fingerprint_terms(terms_df, ["case", "trial", "side"])
    pairs_df = fingerprints_df.groupBy("case", "trial").agg(
        collect_list("fingerprint").alias("both")
    )
    rates_df = pairs_df.groupBy("case").agg(
        avg(fingerprint_similarity(col("both")[0], col("both")[1]))
    )
    expected = {
        case: sum(map(min, *weight_pair)) / sum(map(max, *weight_pair))
        for case, weight_pair in WEIGHTS.items()
    }
    assert dict(rates_df.collect()) == pytest.approx(
        expected, abs=2 / math.sqrt(trials * SAMPLES)
    )


def test_texts_are_weighted_by_word_counts(spark):
    words = random_text(100_000, 0).split()
    shuffled_words = random.Random(0).sample(words, len(words))
    texts = ["b a A\tc b a", None, "", " \n", " ".join(words), " ".join(shuffled_words)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "z")]
    result = fingerprint_texts(documents(spark, rows))
    assert result.columns == ["doc_id", *CONFLICTING_COLUMN_NAMES, "fingerprint"]
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    actual = result.select("doc_id", "fingerprint").collect()
    fingerprints = dict(actual)
    assert len(actual) == len(rows) and len(set(fingerprints.values())) == 4
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[5]
    )

    word_counts_df = create_local_dataframe(
        spark, [("a", 3), ("b", 2), ("c", 1)], "term string, weight int"
    )
    assert fingerprint_terms(word_counts_df, []).first().fingerprint == fingerprints[0]


def test_handles_empty_table(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
