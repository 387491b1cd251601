"""Tests for exact and approximate statistics, using NumPy as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfscope.functions.moments import paired_correlation, summarize_values
from shelfscope.operators import categories, statistics
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.operators.reviewers import METRICS
from shelfscope.plans import quality, reviews, reviews_sql
from tests.helpers import assert_same_rows, run_sql, write_tables

RNG = np.random.default_rng(3)
SAMPLES = {
    "normal": RNG.normal(size=3001),
    "every magnitude": RNG.choice([-1, 0, 1], 2000)
    * 10.0 ** RNG.uniform(-300, 100, 2000),
    "narrow and far from zero": 1e9 + RNG.random(2002),
    "a third equal": np.concatenate([np.full(1000, 0.3), RNG.random(2000)]),
    "two clusters": np.concatenate([RNG.random(500), 1e6 + RNG.random(500)]),
    "constant": np.full(7, 0.1),
    "four": np.array([1.0, 2.0, 3.0, 4.0]),
    None: np.array([5e-324, 7.0]),
}


def test_describe_matches_numpy(spark, either_scale):
    rows = [
        (name, x)
        for name, xs in SAMPLES.items()
        for x in [*xs.tolist(), None, math.nan]
    ]
    df = create_local_dataframe(
        spark, [*rows, ("one", 2.0), ("none", None)], "name string, x double"
    )
    stats_by_name = {
        row.name: row for row in statistics.describe(df, "x", ["name"]).collect()
    }

    for name, xs in SAMPLES.items():
        row = stats_by_name[name]
        assert (row.n, row.num_nulls, row.minimum, row.maximum) == (
            len(xs),
            2,
            xs.min(),
            xs.max(),
        )
        quartiles = np.quantile(xs, [0.25, 0.5, 0.75])
        assert [row.p25, row.p50, row.p75] == pytest.approx(quartiles, rel=1e-15, abs=0)
        assert row.mean == pytest.approx(xs.mean(), rel=1e-12)
        assert row.variance == pytest.approx(xs.var(ddof=1), rel=1e-5)
    assert stats_by_name["constant"].variance == 0
    assert stats_by_name["one"][1:] == (0, 1, 2.0, None, None, 2.0, 2.0, 2.0, 2.0, 2.0)
    assert stats_by_name["none"][1:] == (1, 0, *[None] * 8)


def test_describe_bounds_histogram_size_for_high_cardinality_input(spark, monkeypatch):
    histogram_sizes = []
    original_summarise = statistics._summarise

    def summarise_spy(histogram, by):
        histogram_sizes.append(histogram.count())
        return original_summarise(histogram, by)

    monkeypatch.setattr(statistics, "_summarise", summarise_spy)
    row = statistics.describe(spark.range(1_000_000), "id").first()
    assert (row.p25, row.p50, row.p75) == (249999.75, 499999.5, 749999.25)
    assert histogram_sizes[0] <= statistics.MAX_HISTOGRAM_ROWS


def test_correlation_from_summaries_matches_expanded_pairs(spark):
    rows = [
        (
            key,
            float(RNG.integers(1, 6) + key % 2),
            999.98 + 0.01 * (RNG.random() < key / 9),
        )
        for key in RNG.integers(0, 9, 200).tolist()
    ]
    df = create_local_dataframe(spark, rows, "key long, x double, y double")
    summaries_df = df.groupBy("key").agg(
        *[summarize_values(col(c)).alias(c) for c in "xy"]
    )
    pairs = [
        (x, y)
        for left_key, x, _ in rows
        for right_key, _, y in rows
        if left_key == right_key
    ]
    actual = summaries_df.agg(paired_correlation(col("x"), col("y"))).first()[0]
    assert actual == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)


@pytest.mark.parametrize(("ratings", "error"), [([4.0], None), ([1.0, 4.0], 3.0)])
def test_baseline_rmse_uses_leave_one_out_predictions(spark, tmp_path, ratings, error):
    data_dir = write_tables(
        tmp_path, reviews=[{"asin": "A", "overall": r} for r in ratings]
    )
    expected = [
        (name, len(ratings), error) for name in ("global", "product", "reviewer")
    ]
    assert_same_rows(reviews.baseline_rmse(spark, data_dir).collect(), expected)


def assert_quartiles_within_tolerance(row, values):
    values = np.array([value for value in values if value is not None], dtype=float)
    assert row.n == len(values)
    for name, p in statistics.QUARTILES.items():
        if row.n:
            assert (values < row[name]).sum() <= (p + 0.001) * row.n + 1
            assert (values <= row[name]).sum() >= (p - 0.001) * row.n - 1
        else:
            assert row[name] is None


def test_approximate_price_quartiles(spark, any_shop):
    _, prices = run_sql(
        any_shop, "SELECT price FROM products_raw WHERE isfinite(price)"
    )
    (row,) = quality.approx_price_summary(spark, any_shop).collect()
    assert_quartiles_within_tolerance(row, [price for (price,) in prices])
    if prices:
        expected = (
            np.mean(prices),
            np.std(prices, ddof=1),
            np.min(prices),
            np.max(prices),
        )
        assert (row.mean, row.std, row.minimum, row.maximum) == pytest.approx(expected)


def test_approximate_reviewer_quartiles(spark, any_shop):
    columns, profiles = run_sql(any_shop, reviews_sql.REVIEWER_PROFILE)
    rows = reviews.approx_reviewer_quartiles(spark, any_shop).collect()
    assert sorted(row.metric for row in rows) == sorted(METRICS)
    for row in rows:
        assert_quartiles_within_tolerance(
            row, [profile[columns.index(row.metric)] for profile in profiles]
        )


def test_reach_is_exact_for_small_categories(spark, any_shop):
    sql = """
        SELECT categories[1][1] AS top, count(*), count(DISTINCT reviewer_id), count(DISTINCT asin)
        FROM reviews JOIN products USING (asin) WHERE top <> '' GROUP BY top"""
    actual = reviews.approx_category_reach(spark, any_shop).collect()
    assert sorted(actual) == sorted(run_sql(any_shop, sql)[1])


def test_large_category_reach_is_within_tolerance_and_ignores_duplicates(spark):
    id_col = col("id")
    reviews_df = spark.range(200_000).select(
        id_col.cast("string").alias("reviewer_id"),
        (id_col % 50_000).cast("string").alias("asin"),
    )
    products_df = spark.range(50_000).select(
        id_col.cast("string").alias("asin"), lit([["Books"]]).alias("categories")
    )
    baseline = categories.estimate_category_reach(reviews_df, products_df).first()
    actual_df = categories.estimate_category_reach(
        reviews_df.union(reviews_df).repartition(5), products_df
    )
    assert baseline[2:] == pytest.approx((200_000, 50_000), rel=0.05)
    assert actual_df.first() == ("Books", 400_000, *baseline[2:])
