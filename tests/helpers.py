"""Test helpers for building small tables and comparing results."""

import importlib
import math
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscope.operators import (
    components,
    joins,
    propagation,
    ranking,
    similarity,
    statistics,
)
from shelfscope.schemas import TABLES
from shelfscope.sources.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stopping_before_commit(folder_name=""):
    """Simulate a crash between staging and publishing, for paths containing ``folder_name``."""
    original_rename = FileSystem.rename

    def fail_or_rename(fs, source, target):
        if folder_name in target:
            raise Stopped
        original_rename(fs, source, target)

    return mock.patch.object(FileSystem, "rename", fail_or_rename)


@contextmanager
def lowered_thresholds(spark):
    """Lower all size thresholds so small tables exercise the large-table code paths."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack:
        for module, overrides in [
            (joins, {"SAMPLE_FRACTION": 0.5, "MIN_SAMPLED_ROWS": 1}),
            (statistics, {"MAX_HISTOGRAM_ROWS": 200}),
            (ranking, {"SINGLE_SORT_ROWS": 3}),
            (components, {"EDGES_PER_PIECE": 16}),
            (propagation, {"LINKS_PER_TASK": 4}),
            (similarity, {"WORDS_PER_CELL": 25, "QUERIES_PER_TILE": 25}),
        ]:
            stack.enter_context(mock.patch.multiple(module, **overrides))
        for key, value in spark_conf.items():
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def get_reference_sql(query):
    """Return a built-in query's reference SQL from its companion ``_sql`` module, or ``None``."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_tables(data_dir, **rows):
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in TABLES:
        write_table(
            Path(data_dir) / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def records(file_name, *texts, first=0):
    """Build the raw record rows for one CSV file, numbered from ``first``."""
    return [
        {"file_name": file_name, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(texts, first)
    ]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted((_plain(tuple(row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        value = list(value.items())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
