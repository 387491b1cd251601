"""Query plans for reviewer activity and product ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators import categories, ratings, reviewers, statistics
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEWS
from shelfscope.sources.tables import load


def review_votes_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's helpful votes, total votes and year."""
    return reviewers.extract_votes_and_year(load(spark, data_dir, REVIEWS))


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's review count, mean rating, first review year and vote totals."""
    return reviewers.reviewer_profiles(load(spark, data_dir, REVIEWS))


def reviewer_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's rating metrics and the mean price of the products they reviewed."""
    return reviewers.reviewer_prices(*_reviews_and_products(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviewer activity, ratings and votes by first review year."""
    return reviewers.reviewer_cohorts(reviewer_profile(spark, data_dir))


def approx_reviewer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the five reviewer metrics in a single pass over the profiles."""
    profiles = reviewer_profile(spark, data_dir)
    metric_values = statistics.unpivot_columns(profiles, reviewers.METRICS, "metric")
    summary = statistics.describe_approximately(metric_values, "value", ["metric"])
    quartiles = summary.select("metric", "n", *statistics.QUARTILES)
    return statistics.fill_missing_groups(quartiles, "metric", reviewers.METRICS)


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per reviewed ASIN, including ASINs missing from the catalogue."""
    counts = ratings.product_ratings(load(spark, data_dir, REVIEWS))
    return counts.select("asin", col("count_rating").alias("rating_count"))


def priced_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rated review to every priced raw listing of its product."""
    listings = load(spark, data_dir, PRODUCTS_RAW)
    return ratings.priced_reviews(load(spark, data_dir, REVIEWS), listings)


def category_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, distinct reviewers, ratings and votes by top-level category and year."""
    return categories.ratings_by_category_and_year(
        *_reviews_and_products(spark, data_dir)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` products with the most ratings in each top-level category."""
    return categories.most_rated_products(
        *_reviews_and_products(spark, data_dir), count
    )


def price_rating_corr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and rating within each top-level category."""
    return categories.price_rating_correlations(*_reviews_and_products(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reviewers and reviewed products per top-level category."""
    return categories.estimate_category_reach(*_reviews_and_products(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out RMSE for the global, product and reviewer mean rating baselines."""
    return ratings.leave_one_out_errors(load(spark, data_dir, REVIEWS))


def _reviews_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, REVIEWS), load(spark, data_dir, PRODUCTS)
