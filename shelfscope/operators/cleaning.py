"""Conversion of missing-value placeholders to nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscope.functions.missing import finite, null_if_missing


def missing_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace placeholders and non-finite numbers with null in ``columns`` (default: all)."""
    col_names = df.columns if columns is None else columns
    return df.withColumns(
        {
            name: null_if_missing(col(name), df.schema[name].dataType)
            for name in col_names
        }
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all ``double`` columns. Strings are unchanged."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: finite(col(name)) for name in double_cols})
