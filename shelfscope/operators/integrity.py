"""Key uniqueness and referential integrity checks.

Ids are compared exactly. A null id never matches, not even another null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shelfscope.functions.catalog import entry_count, related_ids
from shelfscope.operators.cleaning import non_finite_to_null
from shelfscope.operators.joins import is_broadcastable, skew_join, materialize_for_join
from shelfscope.operators.reshape import union_with_label
from shelfscope.schemas import InputError

_EXAMPLES_IN_ERROR = 5


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``InputError`` if the ``key`` column contains nulls or duplicates."""
    counts = df.groupBy(key).count()
    violations = counts.filter(isnull(key) | (col("count") > 1)).take(
        _EXAMPLES_IN_ERROR
    )
    if violations:
        examples = ", ".join(
            f"{value!r} ({row_count} rows)" for value, row_count in violations
        )
        raise InputError(
            f"{table_name}.{key} must be unique and never null, but holds {examples}."
        )


def require_known_ids(references: DataFrame, products: DataFrame) -> None:
    """Raise ``InputError`` if any ``asin`` of ``references`` is null or not in the catalogue."""
    unknown_ids = (
        references.select("asin").distinct().join(products, "asin", "left_anti")
    )
    if examples := unknown_ids.take(_EXAMPLES_IN_ERROR):
        raise InputError(f"References lead nowhere: {[asin for (asin,) in examples]}.")


def count_rows_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows in each table for every non-null ``key`` found in any of them.

    This is a full outer join done as one aggregation, so duplicate keys cause no fan-out.
    """
    keys = union_with_label(
        "table", {name: df.select(key) for name, df in tables.items()}
    )
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return keys.filter(isnotnull(key)).groupBy(key).agg(*counts)


def align_keys(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reconcile product ids between the reviews and the catalogue, including unmatched ids."""
    presence = (
        when(col("product_rows") == 0, "reviews_only")
        .when(col("review_rows") == 0, "catalog_only")
        .otherwise("both")
    )
    counts = count_rows_by_key("asin", review_rows=reviews, product_rows=listings)
    return counts.withColumn("presence", presence)


def find_unknown_reviewed_ids(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return reviewed ids that are ``absent_from`` the catalogue or from every related list."""
    referenced_ids = products.select(explode(related_ids(col("related"))).alias("asin"))
    counts = count_rows_by_key(
        "asin", reviewed=reviews, catalog=products, related=referenced_ids
    )
    return (
        counts.filter(col("reviewed") > 0)
        .unpivot("asin", ["catalog", "related"], "absent_from", "rows")
        .filter(col("rows") == 0)
        .select("absent_from", "asin")
    )


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids."""
    return df.select("asin").dropna().distinct()


def find_orphan_reviews(reviews: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return the reviews whose ``asin`` is null or not among the distinct ``product_ids``."""
    if is_broadcastable(product_ids):
        return reviews.join(product_ids, "asin", "left_anti").select(reviews.columns)
    # Unknown ids are far fewer than known ones, so finding them first can avoid shuffling reviews.
    unknown_ids = distinct_ids(reviews).join(product_ids, "asin", "left_anti")
    unknown_flags = materialize_for_join(unknown_ids.withColumn("_unknown", lit(True)))
    flagged_reviews = skew_join(reviews, unknown_flags, "asin", "left")
    return flagged_reviews.filter(col("_unknown") | isnull("asin")).select(
        reviews.columns
    )


def count_broken_links(df: DataFrame, key: str, product_ids: DataFrame) -> DataFrame:
    """Count the listed and dangling ids for each ``key`` with a non-empty ``related`` map.

    ``none_found`` flags keys with no valid link, including maps that hold only empty lists.
    """
    related = col("related")
    links = df.filter(entry_count(related) > 0).select(
        col(key).alias("owner"), explode_outer(related_ids(related)).alias("asin")
    )
    known_ids = product_ids.withColumn("found", lit(True))
    return (
        skew_join(links, known_ids, "asin", "left")
        .groupBy(col("owner").alias(key))
        .agg(
            count("asin").alias("listed_ids"),
            (count("asin") - count("found")).alias("dangling_ids"),
            (count("found") == 0).alias("none_found"),
        )
    )


def find_products_with_broken_links(products: DataFrame) -> DataFrame:
    """Return the products whose non-empty ``related`` map has an unknown id or no valid link."""
    counts = count_broken_links(products, "asin", products.select("asin"))
    return counts.filter(col("none_found") | (col("dangling_ids") > 0))


def find_duplicate_keys(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of distinct ``versions`` and of extra join rows."""
    clean_listings = non_finite_to_null(listings.filter(isnotnull("asin")))
    duplicates = (
        clean_listings.select("asin", _row_digest(listings.columns).alias("version"))
        .groupBy("asin")
        .agg(
            count("*").alias("product_rows"),
            count_distinct("version").alias("versions"),
        )
        .filter(col("product_rows") > 1)
    )
    review_counts = reviews.groupBy("asin").agg(count("*").alias("review_rows"))
    return (
        duplicates.join(review_counts, "asin", "left")
        .fillna(0, "review_rows")
        .withColumn("surplus_join_rows", col("review_rows") * (col("product_rows") - 1))
    )


def _row_digest(columns: list[str]) -> Column:
    """Hash the whole row with SHA-256 to avoid shuffling its long text columns."""
    # Adding zero to the price turns -0.0 into 0.0.
    row = struct(*columns).withField("price", col("price") + 0.0)
    return unhex(sha2(to_json(row), 256))
