"""Save fixed-size reports as JSON documents.

Results that grow with the input are written as tables and streamed to JSON by
``StagedCommit.write_json``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.sources.store import Store

REPORT_FILE = "report.json"

_STATISTIC_COLUMN_PATTERN = re.compile(
    r"(mean|variance|stddev|num_nulls|num_unknowns|count_distinct)_(.+)"
)


def flat_document(rows: list[Row]) -> dict[str, Any]:
    """Convert a single-row report to a dict with keys formatted like ``numNulls_meanRating``."""
    (row,) = rows
    return {_report_key(column): value for column, value in row.asDict().items()}


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a fixed-size report into a local DataFrame so it can be reused without recomputing."""
    return create_local_dataframe(report.sparkSession, report.collect(), report.schema)


def save_report(
    report: DataFrame,
    output: str,
    formatter: Callable[[list[Row]], Any] = flat_document,
    attachments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute ``report`` once, commit it to ``output`` as JSON, and return it.

    ``formatter`` converts the report rows to a JSON document. ``attachments`` maps names to
    additional JSON documents and tables to include in the same commit.
    """
    report = materialize_report(report)
    documents = {REPORT_FILE: formatter(report.collect()), **(attachments or {})}
    with Store(report.sparkSession, output).commit() as staged:
        staged.write_all(documents)
    return report


def load_report(spark: SparkSession, output: str) -> Any:
    """Load the latest committed report from ``output``."""
    return Store(spark, output).read_json(REPORT_FILE)


def _report_key(column: str) -> str:
    match = _STATISTIC_COLUMN_PATTERN.fullmatch(column)
    return "_".join(map(_camel_case, match.groups())) if match else column


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
