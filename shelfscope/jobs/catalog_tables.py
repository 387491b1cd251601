"""Build tables derived from the catalogue. Each run supersedes the previous table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.decoding import decode_catalog
from shelfscope.operators.features import product_features, titles_and_categories
from shelfscope.operators.integrity import require_primary_key
from shelfscope.schemas import PRODUCT_PROCESSED, PRODUCTS, PRODUCTS_RAW, REVIEWS
from shelfscope.sources.store import save_table
from shelfscope.sources.tables import open_input


def decode_products(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Decode the raw catalogue's nested columns and save it, preserving undecodable text."""
    decoded = decode_catalog(open_input(spark, products, PRODUCTS_RAW))
    return save_table(decoded, output, PRODUCTS.name)


def prepare_titles(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Save titles and top-level categories as input for the embedding and encoding jobs."""
    catalog = open_input(
        spark, products, PRODUCTS.select(["asin", "title", "categories"])
    )
    return save_table(titles_and_categories(catalog), output, PRODUCT_PROCESSED.name)


def build_feature_table(
    spark: SparkSession, reviews: str, products: str, output: str
) -> DataFrame:
    """Save rating, rank, neighbour and imputed features with one row per product."""
    catalog = open_input(spark, products, PRODUCTS)
    require_primary_key(catalog, "asin", PRODUCTS.name)
    ratings = open_input(spark, reviews, REVIEWS.select(["asin", "overall"]))
    return save_table(product_features(ratings, catalog), output, "product_features")
