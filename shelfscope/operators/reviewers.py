"""Per-reviewer profiles.

Profiles are built from mergeable aggregates, so the batch, incremental and streaming jobs share
one definition, and high-volume reviewers are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide, zeroifnull

from shelfscope.functions.missing import finite, is_finite
from shelfscope.functions.reviews import helpful_votes, review_year, total_votes
from shelfscope.operators.joins import skew_join

PROFILE_INPUTS = ("reviewer_id", "asin", "helpful", "overall", "unix_review_time")
METRICS = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)


def extract_votes_and_year(reviews: DataFrame) -> DataFrame:
    """Return each review's ids, helpful votes, total votes and year."""
    return reviews.select(
        "reviewer_id",
        "asin",
        helpful_votes(col("helpful")).alias("helpful_votes"),
        total_votes(col("helpful")).alias("total_votes"),
        review_year(col("unix_review_time")).alias("review_year"),
    )


def review_contributions(reviews: DataFrame) -> DataFrame:
    """Return each review's contribution to its reviewer's totals, skipping null reviewer ids.

    A null or malformed value excludes the review from the affected total only.
    """
    rating = finite(col("overall"))
    return reviews.filter(isnotnull("reviewer_id")).select(
        "reviewer_id",
        isnotnull("asin").cast("long").alias("number_products_rated"),
        rating.alias("rating_sum"),
        rating.isNotNull().cast("long").alias("rating_count"),
        review_year(col("unix_review_time")).alias("reviewing_since"),
        zeroifnull(helpful_votes(col("helpful"))).alias("helpful_votes"),
        zeroifnull(total_votes(col("helpful"))).alias("total_votes"),
    )


def combined(total: str) -> Column:
    """Return the aggregate expression that merges partial values of the column ``total``."""
    return F.min(total) if total == "reviewing_since" else F.sum(total)


def aggregate_reviewer_totals(totals: DataFrame) -> DataFrame:
    """Merge review contributions or partial totals into one row per reviewer."""
    agg_exprs = [
        combined(name).alias(name) for name in totals.columns if name != "reviewer_id"
    ]
    return totals.groupBy("reviewer_id").agg(*agg_exprs)


def with_mean_rating(totals: DataFrame) -> DataFrame:
    """Add ``avg_ratings``, the only metric that is not directly mergeable."""
    return totals.withColumn("avg_ratings", try_divide("rating_sum", "rating_count"))


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute ``METRICS`` for each non-null reviewer. Reviews are not deduplicated."""
    return with_mean_rating(
        aggregate_reviewer_totals(review_contributions(reviews))
    ).select("reviewer_id", *METRICS)


def reviewer_cohorts(profiles: DataFrame) -> DataFrame:
    """Aggregate profiles by first review year, weighting reviewers equally."""
    return (
        profiles.filter(isnotnull("reviewing_since"))
        .groupBy("reviewing_since")
        .agg(
            count("*").alias("reviewers"),
            avg("number_products_rated").alias("mean_products_rated"),
            avg("avg_ratings").alias("mean_avg_rating"),
            *vote_sums(),
        )
    )


def reviewer_prices(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute rating and price metrics for reviewers of at least one priced product.

    Both sets of metrics come from one aggregation, so the reviews are read once.
    """
    prices = products.select("asin", "price").filter(is_finite(col("price")))
    valid_reviews = reviews.select("reviewer_id", "asin", "overall").filter(
        isnotnull("reviewer_id")
    )
    return (
        skew_join(valid_reviews, prices, "asin", "left")
        .groupBy("reviewer_id")
        .agg(
            count("asin").alias("number_products_rated"),
            avg(finite(col("overall"))).alias("avg_ratings"),
            count("price").alias("priced_reviews"),
            avg("price").alias("mean_price"),
        )
        .filter(col("priced_reviews") > 0)
    )


def vote_sums() -> list[Column]:
    """Return sum expressions for both vote columns, defaulting to 0 when no review has votes."""
    return [
        zeroifnull(F.sum(name)).alias(name) for name in ("helpful_votes", "total_votes")
    ]
