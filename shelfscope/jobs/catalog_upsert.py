"""Upsert delivered product files into the typed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, when

from shelfscope.operators import deliveries
from shelfscope.operators.decoding import UNDECODABLE_FLAGS, decode_catalog
from shelfscope.operators.integrity import require_primary_key
from shelfscope.operators.ranking import top_per_group
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW
from shelfscope.sources.delivery_store import QUARANTINE, QUARANTINE_SCHEMA
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_input, open_records
from shelfscope.workspace import materialize

CATALOG = "catalog"
_UPDATES = "updates"
_MISSING_ASIN = "missing_asin"


def upsert_catalog(
    spark: SparkSession, products: str, records: str, output: str
) -> DataFrame:
    """Upsert the latest valid record for each product into the catalogue and save the result.

    New records are deduplicated together with previous updates, so replayed or late-arriving files
    never overwrite a newer record. Each run commits a full snapshot, and the previous one stays
    readable. The returned action column is relative to the input catalogue.
    """
    store = Store(spark, output)
    base = open_input(spark, products, PRODUCTS)
    validated = materialize(_validate(open_records(spark, records)))
    with store.commit() as txn:
        txn.write_table(QUARANTINE, _get_new_rejected_records(validated, store))
        latest_records = _with_upsert_action(
            _get_latest_records(validated, store), base
        )
        updates = txn.write_and_read(_UPDATES, latest_records)
        merged = base.join(updates, "asin", "left_anti").unionByName(
            updates.select(base.columns)
        )
        require_primary_key(txn.write_and_read(CATALOG, merged), "asin", CATALOG)

    actions = store.read_latest(_UPDATES, "asin string, action string")
    catalog = store.read_latest(CATALOG, PRODUCTS.schema)
    return catalog.join(actions, "asin", "left").fillna("kept", "action")


def _validate(records: DataFrame) -> DataFrame:
    """Validate and decode records, also flagging missing ASINs and undecodable nested fields."""
    status = col("status")
    error_status = when(status != deliveries.VALID, status).when(
        isnull("asin"), _MISSING_ASIN
    )
    for flag in UNDECODABLE_FLAGS:
        error_status = error_status.when(col(flag), flag)
    decoded = decode_catalog(deliveries.validate_records(records, PRODUCTS_RAW))
    rejected_text = when(status != deliveries.VALID, col("record_text")).alias(
        "record_text"
    )
    validated = decoded.withColumn("status", error_status.otherwise(status))
    return validated.select(
        *deliveries.RECORD_KEY, status, rejected_text, *PRODUCTS.columns
    )


def _get_new_rejected_records(validated: DataFrame, store: Store) -> DataFrame:
    rejected = deliveries.get_rejected_records(validated)
    if not store.commits():
        return rejected
    quarantined = store.read(QUARANTINE, QUARANTINE_SCHEMA)
    return rejected.join(quarantined, list(deliveries.RECORD_KEY), "left_anti")


def _get_latest_records(validated: DataFrame, store: Store) -> DataFrame:
    valid = deliveries.get_valid_rows(validated)
    candidates = valid.union(store.read_latest(_UPDATES, valid.schema))
    newest_first = [desc(name) for name in deliveries.RECORD_KEY]
    return top_per_group(candidates, ["asin"], newest_first, 1).drop("rank")


def _with_upsert_action(updates: DataFrame, base: DataFrame) -> DataFrame:
    existing = base.select("asin", lit("replaced").alias("action"))
    return updates.join(existing, "asin", "left").fillna("inserted", "action")
