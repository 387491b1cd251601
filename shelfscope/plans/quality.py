"""Individual data quality checks from the audit, with row-level drill-down queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shelfscope.operators import audit, integrity, profiling, statistics
from shelfscope.operators.cleaning import missing_to_null, non_finite_to_null
from shelfscope.operators.reshape import union_with_label
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEWS, Table
from shelfscope.sources.tables import load


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of reviews and the raw catalogue."""
    profiles = {
        table.name: profiling.profile_columns(load(spark, data_dir, table))
        for table in (REVIEWS, PRODUCTS_RAW)
    }
    return union_with_label("table_name", profiles)


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage missing in each column of both raw inputs, to two decimal places."""
    percentages = {
        table.name: audit.missing_percentages(load(spark, data_dir, table))
        for table in (REVIEWS, PRODUCTS_RAW)
    }
    return statistics.round_double_columns(union_with_label("table_name", percentages))


def missing_percent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage missing in each raw catalogue column, by top-level category."""
    listings = audit.with_raw_category(load(spark, data_dir, PRODUCTS_RAW))
    counts = profiling.missing_counts(listings, ["category"])
    return counts.withColumnRenamed("row_count", "product_rows")


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for each scalar numeric review and catalogue column."""
    summaries = {
        table.name: statistics.describe_columns(
            load(spark, data_dir, table), table.numeric_columns, "column_name"
        )
        for table in (REVIEWS, PRODUCTS)
    }
    return union_with_label("table_name", summaries)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min, exact median and max of raw prices, to two decimal places."""
    stats = audit.price_statistics(load(spark, data_dir, PRODUCTS_RAW))
    return statistics.round_double_columns(
        stats.toDF("mean", "std", "minimum", "median", "maximum")
    )


def approx_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw catalogue prices in one pass, with exact moments and approximate quartiles."""
    return statistics.describe_approximately(
        load(spark, data_dir, PRODUCTS_RAW), "price"
    )


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded correlation of rating and price over joined review-listing pairs."""
    tables = [
        _load_cleaned(spark, data_dir, table) for table in (REVIEWS, PRODUCTS_RAW)
    ]
    return audit.check_review_links(*tables).select("pairs", "correlation")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw catalogue listings per top-level category, sorted by descending count."""
    counts = audit.count_listings_by_category(
        _load_cleaned(spark, data_dir, PRODUCTS_RAW)
    )
    return counts.orderBy(desc("products"), "category")


def dangling_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan reviews, whose product is missing from the raw catalogue."""
    projection = REVIEWS.select(
        ["reviewer_id", "asin", "summary", "overall", "unix_review_time"]
    )
    catalog_ids = integrity.distinct_ids(load(spark, data_dir, PRODUCTS_RAW))
    orphan_reviews = integrity.find_orphan_reviews(
        load(spark, data_dir, projection), catalog_ids
    )
    return non_finite_to_null(orphan_reviews)


def dangling_related_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with broken related-product links, flagging those with no valid link."""
    return integrity.find_products_with_broken_links(load(spark, data_dir, PRODUCTS))


def review_catalog_key_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile product IDs between reviews and the raw catalogue."""
    return integrity.align_keys(
        load(spark, data_dir, REVIEWS), load(spark, data_dir, PRODUCTS_RAW)
    )


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed product IDs missing from the catalogue or from all related-product lists."""
    reviews = load(spark, data_dir, REVIEWS)
    return integrity.find_unknown_reviewed_ids(reviews, load(spark, data_dir, PRODUCTS))


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw catalogue keys and the fan-out each would cause in a join with reviews."""
    listings = load(spark, data_dir, PRODUCTS_RAW)
    return integrity.find_duplicate_keys(listings, load(spark, data_dir, REVIEWS))


def _load_cleaned(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return missing_to_null(
        load(spark, data_dir, table), ["asin", *table.numeric_columns]
    )
