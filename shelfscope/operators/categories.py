"""Review and product aggregates by category.

The data is skewed: one category may hold a third of the reviews or products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfscope.functions.catalog import category_nodes, top_category
from shelfscope.functions.missing import finite, is_finite
from shelfscope.functions.moments import (
    paired_correlation,
    summarize_values,
    summarize_single_value,
)
from shelfscope.functions.numeric import snap_to_zero
from shelfscope.functions.reviews import helpful_votes, review_year, total_votes
from shelfscope.operators.joins import skew_join
from shelfscope.operators.ranking import top_per_group
from shelfscope.operators.ratings import product_ratings
from shelfscope.operators.reviewers import vote_sums
from shelfscope.operators.statistics import describe

# A sketch keeps 2**14 hashes: it is exact below that, with a standard error of 0.8% above.
_SKETCH_BITS = 14
# Pre-merge sketches in groups of this many tasks, so that no single task has to merge them all.
_SKETCH_FAN_IN = 512


def select_categorised_products(products: DataFrame, *columns: str) -> DataFrame:
    """Select ``asin``, ``category`` and the given columns for products with a top category."""
    category = top_category(col("categories")).alias("category")
    return products.select("asin", category, *columns).filter(isnotnull("category"))


def ratings_by_category_and_year(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute review count, distinct reviewers, mean rating and votes per top category and year."""
    year = review_year(col("unix_review_time"))
    dated_reviews = reviews.filter(year.isNotNull()).select(
        "asin",
        "reviewer_id",
        year.alias("review_year"),
        finite(col("overall")).alias("overall"),
        helpful_votes(col("helpful")).alias("helpful_votes"),
        total_votes(col("helpful")).alias("total_votes"),
    )
    return (
        skew_join(dated_reviews, select_categorised_products(products), "asin")
        .groupBy("category", "review_year")
        .agg(
            count("*").alias("review_rows"),
            count_distinct("reviewer_id").alias("reviewers"),
            avg("overall").alias("mean_rating"),
            *vote_sums(),
        )
    )


def most_rated_products(
    reviews: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by rating count per top category; ties go to the smaller id."""
    ratings = product_ratings(reviews).filter(col("count_rating") > 0)
    rated_products = select_categorised_products(products, "title").join(
        ratings, "asin"
    )
    ranked = top_per_group(
        rated_products, ["category"], [desc("count_rating"), "asin"], top_n
    )
    return ranked.select(
        "category", "rank", "asin", "title", "count_rating", "mean_rating"
    )


def prices_by_category(products: DataFrame) -> DataFrame:
    """Compute price summary statistics, including the exact median, per top category."""
    return describe(
        select_categorised_products(products, "price"), "price", ["category"]
    ).select(
        "category",
        (col("n") + col("num_nulls")).alias("product_rows"),
        col("n").alias("priced"),
        "mean",
        "std",
        "minimum",
        col("p50").alias("median"),
        "maximum",
    )


def price_rating_correlations(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of rating and price per top category, one pair per review."""
    rated_reviews = reviews.filter(is_finite(col("overall")))
    ratings = rated_reviews.groupBy("asin").agg(
        summarize_values(col("overall")).alias("ratings")
    )
    priced_products = select_categorised_products(products, "price").filter(
        is_finite(col("price"))
    )
    correlation = paired_correlation(
        col("ratings"), summarize_single_value(col("price"))
    )
    return (
        priced_products.join(ratings, "asin")
        .groupBy("category")
        .agg(
            F.sum("ratings.n").alias("pairs"),
            snap_to_zero(correlation).alias("correlation"),
        )
    )


def category_tree_counts(products: DataFrame) -> DataFrame:
    """Count the products under each node of the category tree."""
    nodes = products.select(explode(category_nodes(col("categories"))).alias("path"))
    counts = nodes.groupBy("path").agg(count("*").alias("product_count"))
    return counts.select("path", array_size("path").alias("depth"), "product_count")


def estimate_category_reach(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the number of distinct reviewers and reviewed products per top category.

    A theta sketch keeps the smallest hashes it has seen, so its estimate depends only on the set
    of ids, not on their order or on duplicates.
    """

    def build_sketch(col_name: str) -> Column:
        # Sketches skip the empty string, which is a valid id here, so hash the ids first.
        hashed = when(isnotnull(col_name), xxhash64(col_name))
        return theta_sketch_agg(hashed, _SKETCH_BITS).alias(col_name)

    def estimate_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(col_name, _SKETCH_BITS))

    return (
        skew_join(
            reviews.select("asin", "reviewer_id"),
            select_categorised_products(products),
            "asin",
        )
        .withColumn("task_group", floor(spark_partition_id() / _SKETCH_FAN_IN))
        .groupBy("category", "task_group")
        .agg(
            count("*").alias("review_rows"),
            build_sketch("reviewer_id"),
            build_sketch("asin"),
        )
        .groupBy("category")
        .agg(
            F.sum("review_rows").alias("review_rows"),
            estimate_distinct("reviewer_id").alias("approx_reviewers"),
            estimate_distinct("asin").alias("approx_products"),
        )
    )
