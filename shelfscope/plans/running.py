"""Helpers for running batch and streaming jobs on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.schemas import Table
from shelfscope.sources.tables import table_path
from shelfscope.workspace import new_scratch_path


def run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *inputs: Table,
    **options,
) -> DataFrame:
    """Run ``job`` with a new scratch output directory and return its result."""
    paths = [table_path(data_dir, table) for table in inputs]
    return job(spark, *paths, new_scratch_path(spark, job.__name__), **options)


def run_stream(
    start_fn: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *inputs: Table,
) -> str:
    """Run a streaming query until all input is processed and return its new output directory."""
    output = new_scratch_path(spark, start_fn.__name__)
    start_fn(
        spark, *[table_path(data_dir, table) for table in inputs], output
    ).awaitTermination()
    return output
