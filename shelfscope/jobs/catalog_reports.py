"""Single-row summary reports for the catalogue and its derived features."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shelfscope.operators.cleaning import non_finite_to_null
from shelfscope.operators.features import sales_rank_features
from shelfscope.operators.imputation import (
    IMPUTED_PRICES,
    compute_price_fill_values,
    with_imputed_values,
)
from shelfscope.operators.ratings import (
    RATING_FEATURES,
    product_ratings,
    with_rating_features,
)
from shelfscope.operators.related import neighbor_features
from shelfscope.operators.statistics import column_statistics
from shelfscope.schemas import PRODUCTS, REVIEWS
from shelfscope.sources.reports import save_report
from shelfscope.sources.tables import open_input

_PREVIEW_PRODUCT_COUNT = 5

_log = logging.getLogger(__name__)


def catalog_overview(
    spark: SparkSession, products: str, output: str, asin: str | None = None
) -> DataFrame:
    """Report the product count and mean price, and preview a few products plus a requested ASIN."""
    catalog = non_finite_to_null(open_input(spark, products, PRODUCTS))
    sample = [row.asDict() for row in catalog.take(_PREVIEW_PRODUCT_COUNT)]
    matches = [row.asDict() for row in catalog.filter(col("asin") == asin).take(1)]
    preview = {
        "products": sample,
        "ids": [product["asin"] for product in sample],
        "chosen": matches,
    }
    for name, section in preview.items():
        _log.info("%s:\n%s", name, "\n".join(map(str, section)))

    report = catalog.agg(_count_total(), *column_statistics(["price"], "mean"))
    return save_report(report, output, attachments={"preview.json": preview})


def rating_report(
    spark: SparkSession, reviews: str, products: str, output: str
) -> DataFrame:
    """Summarise the mean rating and the rating count over all catalogue products."""
    ratings = product_ratings(
        open_input(spark, reviews, REVIEWS.select(["asin", "overall"]))
    )
    features = with_rating_features(_read_catalog(spark, products), ratings)
    statistics = column_statistics(RATING_FEATURES, "mean", "variance", "num_nulls")
    return save_report(features.agg(_count_total(), *statistics), output)


def sales_rank_report(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Summarise top-level categories and sales ranks, counting each product once per rank entry."""
    report = sales_rank_features(
        _read_catalog(spark, products, "categories", "sales_rank")
    ).agg(
        _count_total(),
        *column_statistics(["best_sales_rank"], "mean", "variance"),
        *column_statistics(
            ["category", "best_sales_category"], "num_nulls", "count_distinct"
        ),
    )
    return save_report(report, output)


def neighbor_report(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Summarise the count and mean price of each product's also-viewed products."""
    features = neighbor_features(
        _read_catalog(spark, products, "price", "related")
    ).drop("asin")
    statistics = column_statistics(
        features.columns, "mean", "variance", "stddev", "num_nulls"
    )
    return save_report(features.agg(_count_total(), *statistics), output)


def imputation_report(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Summarise mean- and median-imputed prices, and count imputed titles."""
    catalog = _read_catalog(spark, products, "price", "title")
    is_title_imputed = ~col("title").eqNullSafe(col("unknown_imputed_title"))
    report = with_imputed_values(catalog, compute_price_fill_values(catalog)).agg(
        _count_total(),
        *column_statistics(IMPUTED_PRICES, "mean", "variance", "num_nulls"),
        count_if(is_title_imputed).alias("num_unknowns_unknown_imputed_title"),
    )
    return save_report(report, output)


def _read_catalog(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    return open_input(spark, path, PRODUCTS.select(["asin", *columns]))


def _count_total() -> Column:
    return count("*").alias("count_total")
