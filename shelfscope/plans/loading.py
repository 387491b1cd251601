"""Ingestion, decoding and upsert queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_entries, sort_array, zeroifnull

from shelfscope.functions.catalog import entry_count, related_ids
from shelfscope.functions.missing import finite
from shelfscope.jobs import catalog_tables, ingest
from shelfscope.jobs.catalog_upsert import upsert_catalog
from shelfscope.jobs.profile_refresh import refresh_reviewer_profiles
from shelfscope.jobs.repair import repair_inputs
from shelfscope.operators.decoding import UNDECODABLE_FLAGS
from shelfscope.operators.deliveries import validate_records, get_valid_rows
from shelfscope.operators.reviewers import PROFILE_INPUTS
from shelfscope.plans.running import run_job
from shelfscope.schemas import PRODUCT_CSV, PRODUCTS, PRODUCTS_RAW, REVIEW_CSV, REVIEWS
from shelfscope.sources.tables import load


def ingest_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid review CSV records into a typed table."""
    return run_job(ingest.ingest_reviews, spark, data_dir, REVIEW_CSV)


def ingest_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid product CSV records into a table with the raw catalogue schema."""
    return run_job(ingest.ingest_products, spark, data_dir, PRODUCT_CSV)


def scan_review_csv_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PROFILE_INPUTS
) -> DataFrame:
    """Read only ``columns`` from the valid review records. Other columns are never unquoted."""
    validated = validate_records(load(spark, data_dir, REVIEW_CSV), REVIEWS, columns)
    return get_valid_rows(validated).select(*columns)


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected review and product CSV records with their rejection reasons."""
    return run_job(ingest.validate_deliveries, spark, data_dir, REVIEW_CSV, PRODUCT_CSV)


def decode_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw catalogue's nested columns into typed values, with maps as sorted entries."""
    return run_job(
        catalog_tables.decode_products, spark, data_dir, PRODUCTS_RAW
    ).select(
        "asin",
        _sorted_entries("sales_rank", "category: string, rank: int"),
        "categories",
        _sorted_entries("related", "relation: string, ids: array<string>"),
        *UNDECODABLE_FLAGS,
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product CSV records and return a summary and merge action for each product."""
    return run_job(upsert_catalog, spark, data_dir, PRODUCTS, PRODUCT_CSV).select(
        "asin",
        "action",
        "title",
        "brand",
        finite(col("price")).alias("price"),
        "categories",
        entry_count(col("sales_rank")).alias("rank_entries"),
        zeroifnull(array_size(related_ids(col("related")))).alias("related_ids"),
    )


def reviewer_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored reviewer profiles from the review CSV files."""
    return run_job(refresh_reviewer_profiles, spark, data_dir, REVIEWS, REVIEW_CSV)


def repair_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw catalogue and return each product with its repair metrics and review count."""
    return run_job(repair_inputs, spark, data_dir, REVIEWS, PRODUCTS_RAW)


def _sorted_entries(name: str, fields: str) -> Column:
    return sort_array(map_entries(name)).cast(f"array<struct<{fields}>>").alias(name)
