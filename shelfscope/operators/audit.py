"""The six questions of the data-quality audit.

``listings`` is the raw catalogue, which may contain duplicate ids. Questions 2 to 6 expect
missing ids and numbers to have been converted to null already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    unhex,
    zeroifnull,
)

from shelfscope.functions.catalog import first_category
from shelfscope.functions.moments import paired_correlation, summarize_values
from shelfscope.operators.cleaning import missing_to_null
from shelfscope.operators.decoding import decoded
from shelfscope.operators.integrity import count_broken_links, distinct_ids
from shelfscope.operators.joins import materialize_for_join
from shelfscope.operators.profiling import missing_counts
from shelfscope.operators.reshape import with_pushdown_barrier, union_with_label
from shelfscope.operators.statistics import describe, round_double_columns

# Maps each price statistic, in report order, to its source column.
PRICE_ITEMS = {
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "50%": "p50",
    "max": "maximum",
}


def audit(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Audit the raw tables and return ``(question, item, value)`` rounded to two decimals."""
    clean_reviews = missing_to_null(reviews.select("asin", "overall"))
    clean_listings = missing_to_null(listings, ["asin", "price"])
    empty_item = lit("")
    per_question = {
        "q1_reviews": missing_percentages(reviews),
        "q1_products": missing_percentages(listings),
        "q3": price_statistics(clean_listings).unpivot([], None, "item", "value"),
        "q4": count_listings_by_category(clean_listings),
        "q6": check_related_links(clean_listings).select(
            empty_item, col("any_isolated").cast("int")
        ),
    }
    review_link_results = (
        check_review_links(clean_reviews, clean_listings)
        .select(empty_item, "correlation", col("any_dangling").cast("int"))
        .toDF("item", "q2", "q5")
        .unpivot("item", None, "question", "value")
    )
    results = union_with_label(
        "question", {q: df.toDF("item", "value") for q, df in per_question.items()}
    )
    return round_double_columns(results.unionByName(review_link_results))


def missing_percentages(df: DataFrame) -> DataFrame:
    """Question 1: compute the percentage of missing values per column, before any decoding."""
    return missing_counts(df).select("column_name", "missing_percent")


def check_review_links(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Questions 2 and 5: correlate price with rating and detect orphan reviews in one join.

    ``correlation`` covers all ``pairs`` of a rated review and a priced listing of its product.
    Both sides are pre-aggregated to one row per id, so the pairs are never materialised.
    """
    ratings = reviews.groupBy("asin").agg(
        summarize_values(col("overall")).alias("ratings")
    )
    prices = listings.groupBy("asin").agg(
        summarize_values(col("price")).alias("prices")
    )
    return ratings.join(prices, "asin", "left").agg(
        zeroifnull(F.sum(col("ratings.n") * col("prices.n"))).alias("pairs"),
        paired_correlation(col("ratings"), col("prices")).alias("correlation"),
        (count_if(isnull("prices")) > 0).alias("any_dangling"),
    )


def price_statistics(listings: DataFrame) -> DataFrame:
    """Question 3: return the ``PRICE_ITEMS`` statistics as one row, with an exact median."""
    stats = describe(listings, "price")
    return stats.select(
        [col(source).alias(item) for item, source in PRICE_ITEMS.items()]
    )


def count_listings_by_category(listings: DataFrame) -> DataFrame:
    """Question 4: count listings with a non-null id per top category, including the empty name."""
    return (
        with_raw_category(listings)
        .groupBy("category")
        .agg(count("asin").alias("products"))
    )


def check_related_links(listings: DataFrame) -> DataFrame:
    """Question 6: check whether any listing has ``related`` entries but no id in the catalogue."""
    # Listings have no unique key, but identical text gives the same result, so key on its hash.
    related_texts = listings.select("related").dropna().distinct()
    related_maps = with_pushdown_barrier(
        related_texts, {"value": decoded("related")}
    ).select(unhex(sha2("related", 256)).alias("digest"), col("value").alias("related"))
    counts = count_broken_links(
        materialize_for_join(related_maps), "digest", distinct_ids(listings)
    )
    return counts.agg((count_if("none_found") > 0).alias("any_isolated"))


def with_raw_category(listings: DataFrame) -> DataFrame:
    """Add the first name decoded from ``categories`` as ``category``; drop rows without one."""
    categorised = with_pushdown_barrier(
        listings, {"category": first_category(decoded("categories"))}
    )
    return categorised.filter(isnotnull("category"))
