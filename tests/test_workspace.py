"""Tests that iterative jobs clean up only their own materialized intermediate results."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from shelfscope import workspace
from shelfscope.workspace import RollingTable, materialize


@pytest.fixture
def stored_steps(tmp_path, monkeypatch):
    """Use a temporary shared folder and return a function that counts its materialized steps."""
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    return lambda: len(list(tmp_path.glob("*/step-*")))


def doubled(numbers):
    return materialize(numbers).select((2 * col("id")).alias("id"))


def doubled_three_times(numbers):
    rolling_table = RollingTable()
    for _ in range(3):
        numbers = rolling_table.advance(doubled, numbers)
    return numbers


def test_nested_loops_retain_only_input_and_result(spark, stored_steps):
    input_df = materialize(spark.range(1, 2))
    assert RollingTable().advance(doubled_three_times, input_df).collect() == [(8,)]
    assert input_df.collect() == [(1,)]
    assert stored_steps() == 2


def test_failed_step_preserves_previous_version(spark, stored_steps):
    rolling_table = RollingTable()
    previous_df = rolling_table.advance(spark.range, 1)
    with pytest.raises(SparkRuntimeException):
        rolling_table.advance(
            previous_df.select, raise_error("stopped").cast("long").alias("id")
        )
    assert previous_df.collect() == [(0,)]


def test_cleanup_preserves_steps_from_other_threads(spark, stored_steps):
    other_thread_dfs = []

    def build_step():
        with ThreadPoolExecutor() as pool:
            other_thread_dfs.append(pool.submit(materialize, spark.range(1)).result())
        return spark.range(2)

    RollingTable().advance(build_step)
    assert other_thread_dfs[0].collect() == [(0,)]
