"""Streaming jobs that incrementally update review tables and reports, and their output readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.missing import finite
from shelfscope.operators.integrity import distinct_ids, find_orphan_reviews
from shelfscope.operators.joins import materialize_for_join
from shelfscope.operators.profiling import missing_counts
from shelfscope.operators.ratings import (
    product_ratings,
    with_rating_features,
    zeros_to_null,
)
from shelfscope.operators.reviewers import PROFILE_INPUTS, reviewer_profiles
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEW_CSV, REVIEWS
from shelfscope.sources.csv_records import read_records
from shelfscope.sources.delivery_store import QUARANTINE, DeliveryStore
from shelfscope.sources.filesystem import escape_glob_path
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.store import StagedCommit, Store
from shelfscope.sources.tables import open_input
from shelfscope.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    stream_file_paths,
    commit_batches,
    read_stream,
)

_PROFILE_SCHEMA = (
    "reviewer_id string, number_products_rated long, avg_ratings double, reviewing_since long, "
    "helpful_votes long, total_votes long"
)
_RATING_SCHEMA = "asin string, mean_rating double, count_rating long"
_MISSING_PRODUCT_SCHEMA = (
    "asin string, review_rows long, first_time double, last_time double"
)
_MISSING_VALUES = "missing_values"
_MISSING_VALUES_SCHEMA = (
    "column_name string, row_count long, missing_count long, missing_percent double"
)


def stream_review_files(
    spark: SparkSession,
    files: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    export_names: bool = False,
) -> StreamingQuery:
    """Ingest incoming review CSV files, quarantining bad records and tracking per-file counts."""
    store = DeliveryStore(spark, output, REVIEWS, export_names)

    def write_batch(staged: StagedCommit, batch_df: DataFrame) -> None:
        # Safe to collect: a batch contains at most pace.files_per_batch paths.
        paths = [escape_glob_path(path) for (path,) in batch_df.collect()]
        store.write_files(staged, read_records(spark, paths))

    return commit_batches(
        stream_file_paths(spark, files, pace), "append", store, write_batch, pace
    )


def stream_review_records(
    spark: SparkSession,
    records: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    export_names: bool = False,
) -> StreamingQuery:
    """Ingest a table of review CSV records, possibly out of order, and track per-file counts."""
    store = DeliveryStore(spark, output, REVIEWS, export_names)
    stream_df = read_stream(spark, records, REVIEW_CSV, pace)
    return commit_batches(stream_df, "append", store, store.write_records, pace)


def read_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts of loaded, rejected and rated records for each file."""
    file_counts = DeliveryStore(spark, output, REVIEWS).tally()
    return file_counts.select(
        "file_name", "loaded", "rejected", col("with_overall").alias("rated")
    )


def stream_profiles(
    spark: SparkSession, reviews: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain reviewer profiles, upserting only those changed by each micro-batch."""
    profiles = reviewer_profiles(
        read_stream(spark, reviews, REVIEWS.select(PROFILE_INPUTS), pace)
    )
    table = _profile_table(spark, output)
    return commit_batches(profiles, "update", table.store, table.upsert, pace)


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the current profile of every reviewer."""
    return _profile_table(spark, output).read()


def stream_ratings(
    spark: SparkSession,
    reviews: str,
    products: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the mean rating and rating count of each catalog product."""
    catalog = open_input(spark, products, PRODUCTS.select(["asin"]))
    table = _rating_table(spark, output)

    # Join the catalog after aggregating to one row per product, so best sellers cause no skew.
    def write_batch(staged: StagedCommit, updates_df: DataFrame) -> None:
        table.upsert(
            staged, zeros_to_null(updates_df).join(catalog, "asin", "left_semi")
        )

    stream_df = read_stream(spark, reviews, REVIEWS.select(["asin", "overall"]), pace)
    return commit_batches(
        product_ratings(stream_df), "update", table.store, write_batch, pace
    )


def read_ratings(spark: SparkSession, output: str, products: DataFrame) -> DataFrame:
    """Read the current rating features of ``products``, with nulls for unrated products."""
    return with_rating_features(
        products.select("asin"), _rating_table(spark, output).read()
    )


def stream_missing_products(
    spark: SparkSession,
    reviews: str,
    products: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Quarantine reviews of products missing from the raw catalog, and track those products."""
    catalog = open_input(spark, products, PRODUCTS_RAW.select(["asin"]))
    catalog_ids = materialize_for_join(distinct_ids(catalog))
    table = _missing_product_table(spark, output)

    def write_batch(staged: StagedCommit, batch_df: DataFrame) -> None:
        orphan_reviews = staged.write_and_read(
            QUARANTINE, find_orphan_reviews(batch_df, catalog_ids)
        )
        review_time = finite(col("unix_review_time"))
        orphan_stats = orphan_reviews.groupBy("asin").agg(
            count("*").alias("review_rows"),
            F.min(review_time).alias("first_time"),
            F.max(review_time).alias("last_time"),
        )
        table.upsert(staged, orphan_stats.filter(isnotnull("asin")))

    stream_df = read_stream(spark, reviews, REVIEWS, pace)
    return commit_batches(stream_df, "append", table.store, write_batch, pace)


def read_missing_products(spark: SparkSession, output: str) -> DataFrame:
    """Read each missing product's review count and its first and last review times."""
    return _missing_product_table(spark, output).read()


def stream_missing_values(
    spark: SparkSession, reviews: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a report of the percentage of missing values in each review column."""

    def write_batch(staged: StagedCommit, report: DataFrame) -> None:
        staged.write_table(_MISSING_VALUES, report.filter(col("row_count") > 0))

    counts = missing_counts(read_stream(spark, reviews, REVIEWS, pace))
    return commit_batches(counts, "complete", Store(spark, output), write_batch, pace)


def read_missing_values(spark: SparkSession, output: str) -> DataFrame:
    """Read the cumulative missing-value report, which is empty until a review is processed."""
    return Store(spark, output).read_latest(_MISSING_VALUES, _MISSING_VALUES_SCHEMA)


def _profile_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(Store(spark, output), "profiles", "reviewer_id", _PROFILE_SCHEMA)


def _rating_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(Store(spark, output), "rating_features", "asin", _RATING_SCHEMA)


def _missing_product_table(spark: SparkSession, output: str) -> KeyedTable:
    def merge_column(column: str) -> Column:
        return {"review_rows": F.sum, "first_time": F.min, "last_time": F.max}[column](
            column
        )

    return KeyedTable(
        Store(spark, output),
        "missing_products",
        "asin",
        _MISSING_PRODUCT_SCHEMA,
        merge_column,
    )
