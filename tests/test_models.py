"""Test rating regression trees against an exact greedy tree and held-out ratings."""

import math

import numpy as np
import pytest
from shelfscope.operators import splits
from shelfscope.plans import reports
from shelfscope.schemas import PRODUCTS, REVIEWS, TEST_EXAMPLES, TRAIN_EXAMPLES
from shelfscope.sources.tables import load
from tests.helpers import make_dataframe, read_rows, write_tables


def is_number(value):
    return value is not None and math.isfinite(value)


def is_valid_feature_vector(features):
    return (
        features is not None and len(features) == 12 and all(map(is_number, features))
    )


def usable(data_dir, table):
    labeled_rows = [
        row for row in read_rows(data_dir, table) if is_number(row["overall"])
    ]
    rows = [row for row in labeled_rows if is_valid_feature_vector(row["features"])]
    return [
        np.array([row[name] for row in rows])
        for name in ("features", "overall", "example_id")
    ]


def rmse(predictions, labels):
    return math.sqrt(np.mean((np.asarray(predictions) - labels) ** 2))


def predict_with_greedy_tree(x, y, x_test, depth):
    """Fit an exact greedy tree on ``x`` and ``y`` and return predictions for ``x_test``."""
    best_score, split = y.sum() ** 2 / len(y) + 1e-9, None
    for feature in range(x.shape[1] if depth and len(y) > 1 else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        sums = np.cumsum(y[order])[:-1]
        sizes = np.arange(1, len(y))
        scores = (sums**2 / sizes + (y.sum() - sums) ** 2 / sizes[::-1]) * (
            np.diff(values) > 0
        )
        if scores.max() > best_score:
            best_score, split = scores.max(), (
                feature,
                values[scores.argmax() :][:2].mean(),
            )
    predictions = np.full(len(x_test), y.mean())
    if split:
        for is_left in (True, False):
            train_mask, test_mask = (
                (matrix[:, split[0]] <= split[1]) == is_left for matrix in (x, x_test)
            )
            predictions[test_mask] = predict_with_greedy_tree(
                x[train_mask], y[train_mask], x_test[test_mask], depth - 1
            )
    return predictions


def test_model_selection_picks_shallowest_tree_with_zero_rmse(spark, tmp_path):
    features = (
        np.random.default_rng(6).integers(0, 2, (3000, 12)).astype(float).tolist()
    )
    rows = [
        {"example_id": i, "features": f, "overall": sum(f[:7])}
        for i, f in enumerate(features)
    ]
    data_dir = write_tables(
        tmp_path, ml_features_train=rows, ml_features_test=rows[:50]
    )
    (report,) = reports.model_selection_report(spark, data_dir).collect()
    assert report.valid_rmse_depth_5 > 0.5
    assert (report.valid_rmse_depth_12, report.best_depth, report.test_rmse) == (
        0,
        7,
        0,
    )


def test_equivalent_examples_are_assigned_to_same_split(spark):
    rows = [
        {"features": [float(i), zero, missing], "overall": missing}
        for i in range(50)
        for zero, missing in [(0.0, None), (-0.0, math.nan), (0.0, -math.inf)]
    ]
    split_df = splits.split_by_content(
        make_dataframe(spark, TRAIN_EXAMPLES, [*rows, {}])
    )
    assert (split_df.count(), split_df.distinct().count()) == (151, 51)


def test_split_assignment_is_stable_per_example(spark):
    def assign_splits(ids_df, **options):
        return dict(splits.with_split(ids_df.toDF("example_id"), **options).collect())

    baseline = assign_splits(spark.range(4000))
    assert baseline.items() <= assign_splits(spark.range(8000).repartition(3)).items()
    assert baseline != assign_splits(spark.range(4000), seed=1)
    for id_range in (range(2000), range(2000, 4000)):
        assert abs(sum(baseline[i] == "fit" for i in id_range) - 1500) <= 2 * math.sqrt(
            2000
        )
    assert set(assign_splits(spark.range(100), fit_share=1).values()) == {"fit"}
