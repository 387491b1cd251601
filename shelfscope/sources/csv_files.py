"""Read CSV files against a declared schema, matching columns by header name.

Regardless of file size, each record is either valid and typed, or rejected and counted.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, MapType

from shelfscope.functions.literals import decode_literal
from shelfscope.operators import deliveries
from shelfscope.schemas import InputError, Table, get_full_table
from shelfscope.sources.csv_records import read_records
from shelfscope.workspace import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedCsv:
    """The valid ``rows``, the ``rejected`` records, and their ``counts`` by validation status."""

    rows: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def read_csv(spark: SparkSession, path: str, table: Table) -> ValidatedCsv:
    """Read the columns of ``table`` from a CSV file, directory or glob.

    A file whose header has none of the table's columns is assumed to be the wrong input and raises
    ``InputError``.
    """
    records = read_records(spark, path)
    expected_columns = get_full_table(table).columns
    headers = materialize(deliveries.get_file_headers(records))
    for (file_name,) in deliveries.find_unrecognized_files(
        headers, expected_columns
    ).take(1):
        raise InputError(
            f"The first line of {file_name} names none of {expected_columns}."
        )
    return validate_csv(records, table, headers)


def validate_csv(
    records: DataFrame, table: Table, headers: DataFrame | None = None
) -> ValidatedCsv:
    """Parse and validate ``records`` once, matching columns against each file's own header.

    Headers may use either schema names or export names. A record's validity does not depend on
    which columns are selected.
    """
    status_col = col("status")
    validated = deliveries.validate_records(
        records, get_full_table(table), table.columns, headers, export_names=True
    )
    nested_columns = {
        field.name: decode_literal(col(field.name), field.dataType)
        for field in table.schema
        if isinstance(field.dataType, (ArrayType, MapType))
    }
    text_if_rejected = when(status_col != deliveries.VALID, col("record_text"))
    parsed = materialize(
        validated.withColumns(nested_columns | {"record_text": text_if_rejected})
    )

    observed = dict(parsed.groupBy(status_col).count().collect())
    counts = {
        status: observed.get(status, 0)
        for status in (deliveries.VALID, *deliveries.REASONS)
    }
    if reject_counts := {
        reason: counts[reason] for reason in deliveries.REASONS if counts[reason]
    }:
        _log.warning("Left unsound records out of %s: %s.", table.name, reject_counts)
    valid_rows = deliveries.get_valid_rows(parsed).select(table.columns)
    return ValidatedCsv(valid_rows, deliveries.get_rejected_records(parsed), counts)
