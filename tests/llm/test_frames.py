"""Tests for the DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, repeat, spark_partition_id

from shelfscope.llm.frames import materialize_in_small_batches, with_group_aggregates


def test_limits_arrow_batch_size_and_preserves_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).select(repeat(lit("x"), 10_000))
    batch_sizes_df = texts_df.mapInArrow(get_batch_sizes, "size long")
    assert max(materialize_in_small_batches(batch_sizes_df).collect()).size < 2**23
    assert max(batch_sizes_df.collect()).size > 2**24


def test_group_aggregates_keep_skewed_group_spread_across_partitions(
    spark, as_if_large
):
    id_col = col("id")
    skewed_df = spark.range(9000).withColumn("group", greatest(id_col, lit(5999)))
    aggregates = {"first": F.min(id_col)}
    result = with_group_aggregates(
        skewed_df, "group", id_col, aggregates, having=count("*") > 1
    )
    partition_counts = (
        result.groupBy(spark_partition_id(), "group", "first").count().collect()
    )
    assert {row[1:3] for row in partition_counts} == {(5999, 0)}
    assert (
        sum(row["count"] for row in partition_counts)
        == 6000
        > 2 * max(row["count"] for row in partition_counts)
    )
