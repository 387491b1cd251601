"""Catalogue and product feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import catalog_tables
from shelfscope.operators import categories, features, imputation, profiling, ratings
from shelfscope.operators.cleaning import non_finite_to_null
from shelfscope.plans.running import run_job
from shelfscope.schemas import PRODUCTS, REVIEWS
from shelfscope.sources.tables import load

# Default product to look up in a preview.
FEATURED_ASIN = "QZ0ISMRNQH"


def catalog_preview(
    spark: SparkSession, data_dir: str, rows: int = 5, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return the first ``rows`` products in ASIN order, plus the product matching ``asin``."""
    products = load(spark, data_dir, PRODUCTS).select("asin", "title", "brand", "price")
    return profiling.preview_products(non_finite_to_null(products), rows, asin)


def build_product_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of titles and top-level categories for embedding and encoding."""
    return run_job(catalog_tables.prepare_titles, spark, data_dir, PRODUCTS)


def category_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products under each node of the category tree."""
    return categories.category_tree_counts(load(spark, data_dir, PRODUCTS))


def price_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, including the exact median, per top-level category."""
    return categories.prices_by_category(load(spark, data_dir, PRODUCTS))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count for each product."""
    stats = ratings.product_ratings(load(spark, data_dir, REVIEWS))
    return ratings.with_rating_features(
        load(spark, data_dir, PRODUCTS).select("asin"), stats
    )


def sales_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's top-level category and sales rank entries into scalar columns."""
    return features.sales_rank_features(load(spark, data_dir, PRODUCTS))


def imputed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's original and imputed price and title."""
    products = load(spark, data_dir, PRODUCTS)
    return imputation.with_imputed_values(
        products, imputation.compute_price_fill_values(products)
    ).select(
        "asin", "price", *imputation.IMPUTED_PRICES, "title", "unknown_imputed_title"
    )


def impute_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute prices with the top-level category median, falling back to the catalogue median."""
    return imputation.impute_by_category(load(spark, data_dir, PRODUCTS))


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the full feature table, with one row per product."""
    return run_job(
        catalog_tables.build_feature_table, spark, data_dir, REVIEWS, PRODUCTS
    )
