"""Queries that generate and save reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import all_reports, catalog_reports, model_reports, review_reports
from shelfscope.plans.catalog import FEATURED_ASIN
from shelfscope.plans.running import run_job
from shelfscope.schemas import (
    PRODUCT_CSV,
    PRODUCT_PROCESSED,
    PRODUCTS,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
    TEST_EXAMPLES,
    TRAIN_EXAMPLES,
)

_EXAMPLES = (TRAIN_EXAMPLES, TEST_EXAMPLES)


def reviewer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each of the five reviewer metrics, to two decimal places."""
    return run_job(review_reports.reviewer_report, spark, data_dir, REVIEWS)


def product_review_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of rating counts per reviewed product."""
    return run_job(review_reports.product_review_count_report, spark, data_dir, REVIEWS)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks on reviews and the raw catalogue."""
    return run_job(review_reports.quality_audit, spark, data_dir, REVIEWS, PRODUCTS_RAW)


def reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reviewer report and audit on the CSV files, with valid and rejected record counts."""
    return run_job(
        review_reports.delivery_reports, spark, data_dir, REVIEW_CSV, PRODUCT_CSV
    )


def catalog_overview(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Report the catalogue's row count and mean price."""
    return run_job(
        catalog_reports.catalog_overview, spark, data_dir, PRODUCTS, asin=asin
    )


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, variance and null count of the per-product mean rating and rating count."""
    return run_job(catalog_reports.rating_report, spark, data_dir, REVIEWS, PRODUCTS)


def sales_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the products' top-level categories and sales ranks."""
    return run_job(catalog_reports.sales_rank_report, spark, data_dir, PRODUCTS)


def neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and mean price of each product's also-viewed neighbors."""
    return run_job(catalog_reports.neighbor_report, spark, data_dir, PRODUCTS)


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the catalogue after imputing missing prices and titles."""
    return run_job(catalog_reports.imputation_report, spark, data_dir, PRODUCTS)


def title_embedding_report(
    spark: SparkSession, data_dir: str, words: Sequence[str] = model_reports.QUERY_WORDS
) -> DataFrame:
    """Report the ten most similar title words for each query word."""
    job = model_reports.title_embedding_report
    return run_job(job, spark, data_dir, PRODUCT_PROCESSED, words=words)


def category_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the means of the one-hot category vectors and their PCA projections."""
    return run_job(
        model_reports.category_encoding_report, spark, data_dir, PRODUCT_PROCESSED
    )


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test error of a depth-5 decision tree that predicts ratings."""
    return run_job(model_reports.rating_model_report, spark, data_dir, *_EXAMPLES)


def model_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation errors for four tree depths and the best model's test error."""
    return run_job(model_reports.model_selection_report, spark, data_dir, *_EXAMPLES)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine catalogue and model reports and return the number of rows each covers."""
    inputs = (REVIEWS, PRODUCTS, PRODUCT_PROCESSED, *_EXAMPLES)
    return run_job(all_reports.run_all_reports, spark, data_dir, *inputs)
