"""Repair the data quality issues found by the audit so the feature jobs accept the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, isnull, lit, when, zeroifnull

from shelfscope.functions.catalog import related_ids
from shelfscope.operators.integrity import require_primary_key, require_known_ids
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.related import links
from shelfscope.operators.repair import RawCatalog
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEWS
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_input
from shelfscope.workspace import materialize


def repair_inputs(
    spark: SparkSession, reviews: str, products: str, output: str
) -> DataFrame:
    """Save a typed, deduplicated catalogue with no dangling references, and its matching reviews.

    Rejected products and reviews are quarantined with a reason, and undecodable text is preserved.
    Nothing is committed unless the written tables pass the primary key and referential integrity
    checks. Returns one row per product.
    """
    raw_catalog = RawCatalog(open_input(spark, products, PRODUCTS_RAW))
    repaired = materialize(raw_catalog.repaired())
    known_asins = materialize_for_join(
        repaired.select("asin", lit(True).alias("known"))
    )
    flagged_reviews = skew_join(
        open_input(spark, reviews, REVIEWS), known_asins, "asin", "left"
    )
    reason = (
        when(isnull("asin"), "missing_asin").otherwise("unknown_asin").alias("reason")
    )
    orphan_reviews = flagged_reviews.filter(isnull("known")).select(
        *REVIEWS.columns, reason
    )

    store = Store(spark, output)
    with store.commit() as txn:
        catalog = txn.write_and_read(PRODUCTS.name, repaired.select(PRODUCTS.columns))
        valid_reviews = txn.write_and_read(
            REVIEWS.name, flagged_reviews.filter("known").select(REVIEWS.columns)
        )
        txn.write_table("quarantined_products", raw_catalog.dropped())
        txn.write_table("quarantined_reviews", orphan_reviews)
        txn.write_table("undecodable_cells", raw_catalog.undecodable_cells())
        require_primary_key(catalog, "asin", PRODUCTS.name)
        require_known_ids(
            valid_reviews.select("asin").union(links(catalog, None).select("dst")),
            catalog,
        )

    stored_reviews = store.read_latest(REVIEWS.name, REVIEWS.schema)
    review_counts = stored_reviews.groupBy("asin").agg(count("*").alias("review_rows"))
    related_count = zeroifnull(array_size(related_ids(col("related")))).cast("long")
    return repaired.join(review_counts, "asin", "left").select(
        "asin",
        "source_rows",
        "title",
        "price",
        "categories",
        related_count.alias("related_ids"),
        "removed_ids",
        zeroifnull("review_rows").alias("review_rows"),
    )
