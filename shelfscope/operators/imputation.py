"""Imputation of missing prices and titles.

A price of 0 is valid, and imputed values are never used to compute other fill values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfscope.functions.catalog import fill_missing_title, top_category
from shelfscope.functions.missing import finite
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.statistics import describe

IMPUTED_PRICES = ("mean_imputed_price", "median_imputed_price")


class PriceFillValues(NamedTuple):
    """The catalogue's mean and exact median price; both ``None`` if no product has a price."""

    mean: float | None
    median: float | None


def compute_price_fill_values(products: DataFrame) -> PriceFillValues:
    return PriceFillValues(*describe(products, "price").select("mean", "p50").first())


def with_imputed_values(products: DataFrame, fill_values: PriceFillValues) -> DataFrame:
    """Add both ``IMPUTED_PRICES`` and ``unknown_imputed_title`` alongside the original columns."""
    price = finite(col("price"))
    return products.withColumns(
        {
            "price": price,
            "mean_imputed_price": coalesce(price, _double_literal(fill_values.mean)),
            "median_imputed_price": coalesce(
                price, _double_literal(fill_values.median)
            ),
            "unknown_imputed_title": fill_missing_title(col("title")),
        }
    )


def impute_by_category(products: DataFrame) -> DataFrame:
    """Impute missing prices with the top category's median, falling back to the catalogue's."""
    prices = products.select(
        "asin",
        top_category(col("categories")).alias("category"),
        finite(col("price")).alias("price"),
    )
    category_stats = describe(
        prices.select("category", "price").dropna(), "price", ["category"]
    )
    medians = materialize_for_join(category_stats.select("category", "p50"))
    candidates = {
        "own": col("price"),
        "category": col("p50"),
        "catalog": _double_literal(compute_price_fill_values(products).median),
    }
    sources = [when(price.isNotNull(), name) for name, price in candidates.items()]
    return skew_join(prices, medians, "category", "left").select(
        "asin",
        "category",
        coalesce(*candidates.values()).alias("imputed_price"),
        coalesce(*sources, lit("none")).alias("price_source"),
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
