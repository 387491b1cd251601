"""Data profiling: row previews, missing-value counts, cardinality and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    octet_length,
    posexplode,
    sha2,
    to_json,
    var_samp,
    when,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructField

from shelfscope.functions.missing import null_if_missing
from shelfscope.functions.numeric import percent, snap_to_zero
from shelfscope.functions.vectors import is_valid_vector
from shelfscope.operators.cleaning import missing_to_null
from shelfscope.operators.reshape import union_with_label
from shelfscope.operators.statistics import fill_missing_groups

_DIGEST_LENGTH = 64


def preview_products(
    products: DataFrame, num_rows: int = 5, asin: str | None = None
) -> DataFrame:
    """Return two sections: the ``first`` products by ASIN and a ``lookup`` of the given ASIN."""
    sections = {
        "first": products.orderBy("asin").limit(num_rows),
        "lookup": products.filter(col("asin") == asin),
    }
    return union_with_label("section", sections)


def missing_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``missing_percent`` per group and column.

    A single aggregation covers all columns, so streaming DataFrames are also supported.
    """
    counts = [
        count_if(null_if_missing(col(field.name), field.dataType).isNull()).alias(
            field.name
        )
        for field in df.schema
        if field.name not in group_cols
    ]
    totals = df.groupBy(*group_cols).agg(count("*").alias("row_count"), *counts)
    per_column = totals.unpivot(
        [*group_cols, "row_count"], None, "column_name", "missing_count"
    )
    return per_column.select(
        *group_cols, "column_name", "row_count", "missing_count", _missing_percent()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``missing_counts`` metrics and an exact ``distinct_count`` per column in one scan."""
    distinct_keys = missing_to_null(df).select(
        [_distinct_key(field) for field in df.schema]
    )
    unpivoted = distinct_keys.unpivot([], None, "column_name", "value")
    profile = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("missing_count"),
            count("value").alias("distinct_count"),
        )
    )
    full_profile = fill_missing_groups(profile, "column_name", df.columns)
    return full_profile.select(
        "column_name",
        "row_count",
        "missing_count",
        _missing_percent(),
        "distinct_count",
    )


def profile_vectors(
    df: DataFrame, column: str, size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per ``position`` over vectors with ``size`` finite elements."""
    valid_df = df.filter(is_valid_vector(col(column), size))
    elements = valid_df.select(
        *group_cols, posexplode(column).alias("position", "value")
    )
    return elements.groupBy(*group_cols, "position").agg(
        count("*").alias("n"),
        snap_to_zero(avg("value")).alias("mean"),
        var_samp("value").alias("variance"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def _missing_percent() -> Column:
    return percent(col("missing_count"), col("row_count")).alias("missing_percent")


def _distinct_key(field: StructField) -> Column:
    """Build a compact string key for counting distinct values.

    Long strings are replaced by the SHA-256 of the full value to reduce shuffle size. Unhashed
    strings are shorter than a digest, so they cannot collide with one.
    """
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    text = (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value)
    )
    is_short = octet_length(text) < _DIGEST_LENGTH
    return when(is_short, text).otherwise(sha2(text, 256)).alias(field.name)
