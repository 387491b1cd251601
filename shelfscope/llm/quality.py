"""A document quality classifier that uses only text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    shiftrightunsigned,
    xxhash64,
)

from shelfscope.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from shelfscope.llm.frames import repartition_if_small, text_or_empty
from shelfscope.llm.text_features import FEATURES, extract_features
from shelfscope.workspace import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a classifier for ``labels.quality`` (0 or 1) on at most ``max_training_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, and their features are collected to the driver
    rather than their text. Other label values, null ids and labels without a document are ignored.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    candidates = matched_labels.filter(
        sample_key * matched_labels.count() < 2 * max_training_rows
    )
    sampled = candidates.orderBy(sample_key, "quality").limit(max_training_rows)

    labelled = (
        repartition_if_small(docs)
        .select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
    )
    features_col = arrow_udf(_extract_feature_arrays, "array<float>")(text_or_empty())
    with_features = labelled.withColumn("features", features_col)
    # Deduplicate to one example per label, even if several rows share a doc_id.
    examples = with_features.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, table["quality"].to_numpy(), settings)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability of label 1 for ``text``, treating null text as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return arrow_udf(score, "double")(text_or_empty())


def score_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    scored = repartition_if_small(docs).select(
        "doc_id", quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, extract_features(texts).ravel())
