"""Incremental JSON encoding for documents that may contain DataFrames too large for memory."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame

_FRAGMENTS_PER_CHUNK = 20_000


def iter_json_chunks(document: Any) -> Iterator[bytes]:
    """Yield ``document`` as indented UTF-8 JSON in bounded chunks.

    A one-column DataFrame is encoded as an array and a two-column DataFrame as an object. Rows are
    fetched in order, one partition at a time.
    """
    fragments = itertools.chain(_encode_value(document, "\n"), "\n")
    while chunk := "".join(itertools.islice(fragments, _FRAGMENTS_PER_CHUNK)):
        yield chunk.encode()


def _encode_value(value: Any, newline_indent: str) -> Iterable[str]:
    if isinstance(value, DataFrame):
        brackets = "[]" if len(value.columns) == 1 else "{}"
        return _encode_container(brackets, value.toLocalIterator(), newline_indent)
    if isinstance(value, dict):
        return _encode_container("{}", value.items(), newline_indent)
    if isinstance(value, (list, tuple)):
        return _encode_container("[]", zip(value), newline_indent)
    return [json.dumps(value, ensure_ascii=False)]


def _encode_container(
    brackets: str, items: Iterable[tuple], newline_indent: str
) -> Iterator[str]:
    prefix = brackets[0]
    for *key, value in items:
        encoded_key = f"{json.dumps(str(key[0]), ensure_ascii=False)}: " if key else ""
        yield f"{prefix}{newline_indent}  {encoded_key}"
        yield from _encode_value(value, f"{newline_indent}  ")
        prefix = ","
    yield newline_indent + brackets[1] if prefix == "," else brackets
