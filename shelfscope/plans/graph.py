"""Queries on the related-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import components, propagation, ratings, related
from shelfscope.schemas import PRODUCTS, REVIEWS
from shelfscope.sources.tables import load


def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the related-product maps into a labelled, directed edge table."""
    return related.relation_edges(load(spark, data_dir, PRODUCTS))


def related_id_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the references and distinct referring products for each related product ID."""
    return related.related_id_counts(load(spark, data_dir, PRODUCTS))


def neighbor_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the source and destination prices for each also-viewed edge."""
    return related.link_prices(load(spark, data_dir, PRODUCTS))


def neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean price of each product's also-viewed neighbors."""
    return related.neighbor_features(load(spark, data_dir, PRODUCTS))


def neighbor_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neighbor prices and ratings by product and relation."""
    product_ratings = ratings.product_ratings(load(spark, data_dir, REVIEWS))
    return related.neighbor_ratings(load(spark, data_dir, PRODUCTS), product_ratings)


def also_viewed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the also-viewed graph."""
    return components.group_linked_products(load(spark, data_dir, PRODUCTS))


def neighbor_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices by propagating from also-viewed neighbors until convergence."""
    return propagation.fill_prices_from_neighbors(load(spark, data_dir, PRODUCTS))


def prune_dangling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no valid link, including those isolated by cascading removals."""
    return propagation.prune_isolated_products(load(spark, data_dir, PRODUCTS))
