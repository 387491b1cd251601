"""Incrementally refresh the reviewer profile table from new review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfscope.operators.reviewers import (
    METRICS,
    PROFILE_INPUTS,
    aggregate_reviewer_totals,
    combined,
    review_contributions,
    with_mean_rating,
)
from shelfscope.schemas import REVIEWS
from shelfscope.sources.delivery_store import DeliveryStore
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_input, open_records

PROFILES = "profiles"
_TOTALS_SCHEMA = (
    "reviewer_id string, number_products_rated long, rating_sum double, rating_count long, "
    "reviewing_since long, helpful_votes long, total_votes long, initial_rows long, "
    "delivered_rows long"
)


def refresh_reviewer_profiles(
    spark: SparkSession, reviews: str, records: str, output: str
) -> DataFrame:
    """Merge unprocessed review files into the reviewer profiles stored at ``output``.

    Only the initial load reads ``reviews``; later runs upsert only the reviewers that changed. The
    profiles and the processed-file log are committed atomically, so each file is applied exactly
    once even if a run is interrupted.
    """
    input_table = REVIEWS.select(PROFILE_INPUTS)
    store = DeliveryStore(spark, output, input_table)
    totals = _get_totals_table(store)
    if not store.commits(PROFILES):
        with store.commit() as txn:
            initial_reviews = open_input(spark, reviews, input_table)
            totals.upsert(
                txn,
                aggregate_reviewer_totals(
                    _compute_contributions(initial_reviews, delivered=False)
                ),
            )

    with store.commit() as txn:
        new_reviews = store.write_files(txn, open_records(spark, records))
        totals.upsert(
            txn,
            aggregate_reviewer_totals(
                _compute_contributions(new_reviews, delivered=True)
            ),
        )
    return read_refreshed_profiles(spark, output)


def read_refreshed_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Return all profiles, with ``action`` giving the change type since the initial load."""
    action = (
        when(col("delivered_rows") == 0, "kept")
        .when(col("initial_rows") == 0, "inserted")
        .otherwise("updated")
    )
    profiles = with_mean_rating(_get_totals_table(Store(spark, output)).read())
    return profiles.select("reviewer_id", *METRICS, action.alias("action"))


def _get_totals_table(store: Store) -> KeyedTable:
    return KeyedTable(store, PROFILES, "reviewer_id", _TOTALS_SCHEMA, combined)


def _compute_contributions(reviews: DataFrame, delivered: bool) -> DataFrame:
    source_flags = {"initial_rows": not delivered, "delivered_rows": delivered}
    counts = {name: lit(flag).cast("long") for name, flag in source_flags.items()}
    return review_contributions(reviews).withColumns(counts)
