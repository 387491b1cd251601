"""Validation and parsing of delivered CSV records.

Each record is validated independently against its file's header, so a malformed record never
affects another and the records of one large file can be distributed over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    get,
    isnull,
    struct,
    transform,
    when,
)

from shelfscope.functions import csv_text
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.schemas import EXPORT_NAMES, Table

RECORD_KEY = ("file_name", "record_no")

HEADER = "header"
VALID = "sound"
# Rejection reasons, in the order they are checked.
NO_HEADER = "no_header"
BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
REASONS = (NO_HEADER, BAD_QUOTING, FIELD_COUNT, BAD_NUMBER)


def validate_records(
    records: DataFrame,
    table: Table,
    columns: Sequence[str] | None = None,
    headers: DataFrame | None = None,
    export_names: bool = False,
) -> DataFrame:
    """Return each record with its ``status`` and the typed ``columns`` of ``table`` (default: all).

    The status is ``header``, ``sound`` (valid) or the first check that the record fails. Pass
    ``headers`` to override ``get_file_headers(records)`` when some headers arrived earlier. With
    ``export_names``, headers may also use the aliases found in shop exports, e.g. ``reviewerID``.
    """
    projection = table.select(columns)
    col_names = [
        name
        for name in table.columns
        if name in projection.columns + table.numeric_columns
    ]
    layouts = _parse_header_layouts(
        get_file_headers(records) if headers is None else headers,
        col_names,
        export_names,
    )

    record = col("record_text")
    fields = col("_fields")
    joined_df = skew_join(records, materialize_for_join(layouts), "file_name", "left")
    split_df = with_pushdown_barrier(
        joined_df, {"_fields": csv_text.split_fields(record)}
    )
    extracted_df = split_df.withColumns(
        {
            name: csv_text.unquote(get(fields, col("_positions")[name]))
            for name in col_names
        }
    )

    status = (
        when(col("record_no") == 0, HEADER)
        .when(isnull("_width"), NO_HEADER)
        .when(~csv_text.is_fully_parsed(record, fields), BAD_QUOTING)
        .when(array_size(fields) != col("_width"), FIELD_COUNT)
    )
    for name in table.numeric_columns:
        status = status.when(csv_text.is_invalid_number(col(name)), BAD_NUMBER)
    typed_cols = [
        csv_text.parse_value(col(f.name), f.dataType).alias(f.name)
        for f in projection.schema
    ]
    validated_df = with_pushdown_barrier(
        extracted_df, {"status": status.otherwise(VALID)}
    )
    return validated_df.select(*RECORD_KEY, "status", record, *typed_cols)


def get_file_headers(records: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``header`` (record 0) of each file."""
    headers = records.filter(col("record_no") == 0)
    return headers.select("file_name", col("record_text").alias("header"))


def find_unrecognized_files(headers: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the files whose header contains none of ``col_names`` or their export aliases."""
    layouts = _parse_header_layouts(headers, col_names, export_names=True)
    positions = array([col("_positions")[name] for name in col_names])
    return layouts.filter(array_max(positions) < 0).select("file_name")


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed columns of valid records, with their file name and record number."""
    return validated_df.filter(col("status") == VALID).drop("status", "record_text")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw text and rejection ``reason`` of invalid records, excluding headers."""
    rejected_df = validated_df.filter(~col("status").isin(HEADER, VALID))
    return rejected_df.select(*RECORD_KEY, col("status").alias("reason"), "record_text")


def _parse_header_layouts(
    headers: DataFrame, col_names: Sequence[str], export_names: bool
) -> DataFrame:
    """Return each validly quoted header's field count and the first index of each name, or -1."""

    def find_position(name: str) -> Column:
        aliases = [name, EXPORT_NAMES.get(name, name)] if export_names else [name]
        matches = transform("titles", lambda header_name: header_name.isin(aliases))
        return (array_position(matches, True) - 1).cast("int").alias(name)

    header = col("header")
    fields = csv_text.split_fields(header)
    valid_headers = headers.filter(csv_text.is_fully_parsed(header, fields))
    parsed_headers = valid_headers.select(
        "file_name", transform(fields, csv_text.unquote).alias("titles")
    )
    positions = struct(*map(find_position, col_names)).alias("_positions")
    return parsed_headers.select(
        "file_name", array_size("titles").alias("_width"), positions
    )
