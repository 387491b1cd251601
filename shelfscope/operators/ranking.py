"""Ranking and row indexing that avoid single-partition sorts of large DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfscope.workspace import materialize

# Maximum number of rows to sort and index in a single partition.
SINGLE_SORT_ROWS = 100_000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per group with a 1-based ``rank``.

    Spark also applies the ``row_number`` filter before the shuffle, so each task shuffles at most
    ``count`` rows per group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def with_row_index(
    df: DataFrame, rows: int, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a 0-based row index, given the row count ``rows`` and a total ordering ``order_by``.

    Large inputs are range-partitioned, and each partition is offset by the preceding row count.
    """
    if rows <= SINGLE_SORT_ROWS:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(index_col, monotonically_increasing_id())

    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partitions = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first")
    )
    start = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    # Safe to broadcast: one row per shuffle partition.
    offsets = broadcast(
        partitions.select("_range", (start - col("first")).alias("_offset"))
    )
    row_index = (col("_id") + col("_offset")).alias(index_col)
    return sorted_df.join(offsets, "_range").select(*df.columns, row_index)
