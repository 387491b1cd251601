"""Decoding of the raw catalogue's literal strings into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelfscope.functions.literals import decode_literal
from shelfscope.functions.missing import null_if_token
from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.schemas import NESTED_COLUMNS, PRODUCTS

UNDECODABLE_FLAGS = tuple(f"{name}_undecodable" for name in NESTED_COLUMNS)


def decoded(col_name: str) -> Column:
    """Decode a nested column of the raw catalogue to its type in the ``PRODUCTS`` schema."""
    return decode_literal(col(col_name), PRODUCTS.schema[col_name].dataType)


def decode_catalog(listings: DataFrame) -> DataFrame:
    """Decode each nested column independently, replacing its raw text.

    If a value is present but cannot be decoded, it becomes null, ``<name>_undecodable`` is true
    and ``<name>_text`` preserves the original for repair.
    """
    decoded_df = with_pushdown_barrier(
        listings, {f"_{name}": decoded(name) for name in NESTED_COLUMNS}
    )
    columns = {}
    for name, flag in zip(NESTED_COLUMNS, UNDECODABLE_FLAGS, strict=True):
        raw_text, value = col(name), col(f"_{name}")
        undecodable = value.isNull() & null_if_token(raw_text).isNotNull()
        columns |= {
            name: value,
            flag: undecodable,
            f"{name}_text": when(undecodable, raw_text),
        }
    return decoded_df.withColumns(columns).drop(
        *[f"_{name}" for name in NESTED_COLUMNS]
    )
