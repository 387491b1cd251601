"""Plans that run each streaming query to completion and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.running import run_stream
from shelfscope.schemas import (
    PRODUCTS,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
    TEST_EXAMPLES,
    TRAIN_EXAMPLES,
)
from shelfscope.sources.tables import load
from shelfscope.streaming import predictions, reviews


def stream_review_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded, rejected and rated record counts for each delivered review file."""
    output = run_stream(reviews.stream_review_records, spark, data_dir, REVIEW_CSV)
    return reviews.read_file_counts(spark, output)


def stream_reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's profile."""
    output = run_stream(reviews.stream_profiles, spark, data_dir, REVIEWS)
    return reviews.read_profiles(spark, output)


def stream_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each catalogue product."""
    output = run_stream(reviews.stream_ratings, spark, data_dir, REVIEWS, PRODUCTS)
    return reviews.read_ratings(spark, output, load(spark, data_dir, PRODUCTS))


def stream_dangling_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed products that are missing from the raw catalogue."""
    output = run_stream(
        reviews.stream_missing_products, spark, data_dir, REVIEWS, PRODUCTS_RAW
    )
    return reviews.read_missing_products(spark, output)


def stream_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values in each review column."""
    output = run_stream(reviews.stream_missing_values, spark, data_dir, REVIEWS)
    return reviews.read_missing_values(spark, output)


def stream_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test example using a pretrained decision tree."""
    inputs = (TRAIN_EXAMPLES, TEST_EXAMPLES)
    output = run_stream(predictions.stream_predictions, spark, data_dir, *inputs)
    return predictions.read_predictions(spark, output)
