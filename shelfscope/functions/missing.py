"""Detect missing values and normalise them to null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, expr, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Missing-value placeholders used in CSV exports. Matched against the entire, untrimmed field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_TOKEN_ARRAY = f"array{MISSING_TOKENS!r}"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: null for null, false for NaN (ordered above infinity)."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return when(is_finite(number), number)


def null_if_token(text: Column) -> Column:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    return when(~array_contains(expr(_TOKEN_ARRAY), text), text)


def null_if_missing(value: Column, data_type: DataType) -> Column:
    """Replace missing-value tokens (strings) and non-finite values (floats) with null."""
    if isinstance(data_type, StringType):
        return null_if_token(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite(value)
    return value
