"""Strict parsing of raw CSV records.

Spark's CSV parser silently repairs malformed quoting. Errors in a delivery must be reported,
so these expressions accept only fields that are unquoted (no quote, comma or line break) or
fully quoted with inner quotes escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, NumericType

from shelfscope.functions.missing import null_if_token

# Avoid backtracking to keep matching linear and prevent stack overflows on long fields.
_UNCLOSED_QUOTED_FIELD = r'"(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|(?>[^",\r\n]*)'
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes and stopping before the first malformed field."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def is_fully_parsed(record: Column, fields: Column) -> Column:
    """Check whether ``split_fields`` consumed the entire record."""
    return octet_length(array_join(fields, ",")) == octet_length(record)


def has_valid_quoting(record: Column) -> Column:
    """Check quoting. Equivalent to ``is_fully_parsed``, but cheaper if fields are not needed."""
    return record.rlike(rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.rlike(rf"\A(?:(?:{_FIELD}),)*+{_UNCLOSED_QUOTED_FIELD}\z")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse unquoted text as its declared type. Missing tokens and invalid numbers become null."""
    if isinstance(data_type, NumericType):
        return when(text.rlike(_DECIMAL), text.try_cast(data_type))
    return null_if_token(text)


def is_invalid_number(text: Column) -> Column:
    """Check whether unquoted text is neither a decimal number nor a missing value."""
    return ~text.rlike(_DECIMAL) & null_if_token(text).isNotNull()
