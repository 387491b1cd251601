"""Test category one-hot encoding and PCA against NumPy on the full covariance matrix."""

from collections import Counter

import numpy as np
import pytest

from shelfscope.cli import main
from shelfscope.jobs.model_reports import category_encoding_report
from shelfscope.plans import representations
from shelfscope.schemas import PRODUCT_PROCESSED, PRODUCTS
from shelfscope.sources.reports import load_report
from shelfscope.sources.tables import table_path
from tests.helpers import read_rows, write_tables

LABEL_COUNT_CASES = {
    "one label": [5],
    "all tied": [2] * 40,
    "ties across the cut": [9, 7, *[3] * 20, *[1] * 300],
}


@pytest.fixture(params=["shop", "awkward_shop", "empty_shop", *LABEL_COUNT_CASES])
def data_dir(request, tmp_path):
    if request.param not in LABEL_COUNT_CASES:
        return request.getfixturevalue(request.param)
    labels = [
        f"c{i}"
        for i, count in enumerate(LABEL_COUNT_CASES[request.param])
        for _ in range(count)
    ]
    rows = [
        {"asin": str(i), "category": label} for i, label in enumerate([*labels, None])
    ]
    return write_tables(tmp_path, product_processed=rows)


class ReferencePca:
    def __init__(self, data_dir):
        rows = read_rows(data_dir, PRODUCT_PROCESSED)
        self.category = {
            r["asin"]: r["category"] for r in rows if r["category"] is not None
        }
        self.refused = len(rows) - len(self.category)
        counts = Counter(self.category.values())
        self.labels = sorted(counts, key=lambda label: (-counts[label], label))
        self.shares = np.array(
            [counts[label] / len(self.category) for label in self.labels]
        )
        self.covariance = np.diag(self.shares) - np.outer(self.shares, self.shares)
        self.eigenvalues = np.linalg.eigvalsh(self.covariance)[::-1][:15]

    def assert_are_components(self, loadings):
        assert loadings.T @ loadings == pytest.approx(
            np.eye(len(self.eigenvalues)), abs=1e-9
        )
        assert self.covariance @ loadings == pytest.approx(
            loadings * self.eigenvalues, abs=1e-9
        )


def test_one_hot_has_one_dimension_per_label(spark, data_dir):
    reference = ReferencePca(data_dir)
    expected = [
        (
            asin,
            reference.labels.index(category),
            [float(category == label) for label in reference.labels],
        )
        for asin, category in reference.category.items()
    ]
    assert sorted(
        representations.category_one_hot(spark, data_dir).collect()
    ) == sorted(expected)


def test_projects_products_onto_top_principal_components(spark, data_dir):
    reference = ReferencePca(data_dir)
    rows = representations.category_pca(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(reference.category.items())
    vectors = {row.category: row.category_pca for row in rows}
    assert all(row.category_pca == vectors[row.category] for row in rows)
    if rows:
        reference.assert_are_components(
            np.array([vectors[label] for label in reference.labels])
        )


def test_pca_loadings_and_explained_variance_match_reference(spark, data_dir):
    reference = ReferencePca(data_dir)
    rows = representations.category_pca_components(spark, data_dir).collect()
    if len(reference.labels) < 2:
        assert rows == []
        return
    loadings = np.zeros((len(reference.labels), len(reference.eigenvalues)))
    assert len(rows) == loadings.size
    for component, category, variance_ratio, loading in rows:
        loadings[reference.labels.index(category), component] = loading
        expected_ratio = reference.eigenvalues[component] / reference.covariance.trace()
        assert variance_ratio == pytest.approx(expected_ratio, abs=1e-9)
    reference.assert_are_components(loadings)


def test_report_contains_one_hot_and_pca_mean_vectors(
    spark, data_dir, tmp_path, caplog
):
    reference = ReferencePca(data_dir)
    output = str(tmp_path / "report")
    products_path = table_path(data_dir, PRODUCT_PROCESSED)
    rows = category_encoding_report(spark, products_path, output).collect()
    projected_rows = representations.category_pca(spark, data_dir).collect()
    coordinates = zip(*(row.category_pca for row in projected_rows), strict=True)
    assert load_report(spark, output) == {
        "count_total": len(reference.category),
        "meanVector_categoryOneHot": pytest.approx(reference.shares.tolist()),
        "meanVector_categoryPCA": pytest.approx(
            [np.mean(values) for values in coordinates]
        ),
    }
    assert len(rows) == len(reference.labels) + len(reference.eigenvalues)
    assert all(
        row.magnitude == pytest.approx(abs(row.mean_value), abs=1e-9) for row in rows
    )
    assert (f"Refused {reference.refused} of" in caplog.text) == (reference.refused > 0)


def test_every_new_product_is_encoded(spark, any_shop):
    labels = ReferencePca(any_shop).labels
    rows = representations.encode_new_products(spark, any_shop).collect()
    assert sorted(r.asin for r in rows) == sorted(
        p["asin"] for p in read_rows(any_shop, PRODUCTS)
    )
    for row in rows:
        assert len(row.title_vector) == 16 and any(row.title_vector) == (
            row.known_tokens > 0
        )
        if row.category in labels:
            assert labels[row.category_index] == row.category
            assert len(row.category_pca) == min(15, len(labels))
        else:
            assert row.category_index is row.category_pca is None
