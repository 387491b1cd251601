"""Ingest delivered CSV records into a typed table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import deliveries
from shelfscope.operators.reshape import union_with_label
from shelfscope.schemas import PRODUCT_CSV, PRODUCTS_RAW, REVIEW_CSV, REVIEWS
from shelfscope.sources.delivery_store import QUARANTINE, DeliveryStore
from shelfscope.sources.store import save_table
from shelfscope.sources.tables import open_records


def ingest_reviews(
    spark: SparkSession, records: str, output: str, export_names: bool = False
) -> DataFrame:
    """Incrementally ingest new review files and quarantine invalid records."""
    return _ingest(records, DeliveryStore(spark, output, REVIEWS, export_names))


def ingest_products(
    spark: SparkSession, records: str, output: str, export_names: bool = False
) -> DataFrame:
    """Incrementally ingest new product files and quarantine invalid records."""
    return _ingest(records, DeliveryStore(spark, output, PRODUCTS_RAW, export_names))


def validate_deliveries(
    spark: SparkSession, review_records: str, product_records: str, output: str
) -> DataFrame:
    """Validate review and product deliveries, and save each rejected record with its reason."""
    sources = [
        (REVIEW_CSV, review_records, REVIEWS),
        (PRODUCT_CSV, product_records, PRODUCTS_RAW),
    ]
    rejected = {
        source.name: deliveries.get_rejected_records(
            deliveries.validate_records(open_records(spark, path), table, columns=[])
        )
        for source, path, table in sources
    }
    return save_table(union_with_label("source", rejected), output, QUARANTINE)


def _ingest(records: str, store: DeliveryStore) -> DataFrame:
    with store.commit() as txn:
        store.write_files(txn, open_records(store.spark, records))
    return store.rows()
