"""Parse literals such as ``{'Toys': 12}`` or ``[['Books', "Kids' Art"]]`` into typed values.

The format is JSON that also allows single-quoted strings. It is never evaluated as code.
``from_json`` alone would accept trailing text, nulls and numbers in place of strings, so a
regex validates the structure first. All quantifiers are possessive, which keeps matching linear
and prevents stack overflows for lists of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    from_json,
    get,
    map_keys,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
)

_WHITESPACE = r"[ \t\r\n]*+"
_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\x00-\x1f]++|{_ESCAPE})*+{quote}" for quote in "'\""
)


def decode_literal(text: Column, data_type: ArrayType | MapType) -> Column:
    """Parse ``text`` as ``data_type``. Invalid input returns null, never a partial result."""
    well_formed = text.rlike(rf"\A{_WHITESPACE}{_build_value_pattern(data_type)}\z")
    value = from_json(when(well_formed, text), data_type, {"allowSingleQuotes": "true"})
    if isinstance(data_type, MapType):
        # Filter a one-element array to validate the parsed value without parsing it again.
        return get(F.filter(array(value), _has_distinct_keys), 0)
    return value


def _has_distinct_keys(mapping: Column) -> Column:
    keys = map_keys(mapping)
    return array_size(array_distinct(keys)) == array_size(keys)


def _build_value_pattern(data_type: DataType) -> str:
    """Build a regex matching one value of ``data_type`` and any trailing whitespace."""
    if isinstance(data_type, StringType):
        pattern = _STRING
    elif isinstance(data_type, IntegralType):
        pattern = _INTEGER
    elif isinstance(data_type, DoubleType):
        pattern = _NUMBER
    elif isinstance(data_type, ArrayType):
        pattern = (
            rf"\[{_build_items_pattern(_build_value_pattern(data_type.elementType))}\]"
        )
    elif isinstance(data_type, MapType):
        entry_pattern = f"{_build_value_pattern(data_type.keyType)}:{_WHITESPACE}{_build_value_pattern(data_type.valueType)}"
        pattern = rf"\{{{_build_items_pattern(entry_pattern)}\}}"
    else:
        raise TypeError(f"Literal text cannot hold {data_type.simpleString()}.")
    return f"(?:{pattern}){_WHITESPACE}"


def _build_items_pattern(item_pattern: str) -> str:
    return f"{_WHITESPACE}(?:{item_pattern}(?:,{_WHITESPACE}{item_pattern})*+)?+"
