"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from shelfscope.workspace import materialize

# Hot keys are detected by sampling, which affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A hot key is split into salt buckets this many times smaller than an average shuffle partition.
PIECES_PER_PARTITION = 16

_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Run ``left.join(right, on, how)``, handling skewed keys (including null) in ``left``.

    If either side ``is_broadcastable``, a plain join is used. Otherwise each hot key is salted
    across several tasks and the matching rows of the other side are replicated to each. With
    ``many_to_many``, an inner join also salts the hot keys of ``right``.
    """
    if how not in _LEFT_DRIVEN_JOINS or (many_to_many and how != "inner"):
        raise ValueError(f"A {how} join cannot copy rows without changing its result.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, join_keys, how)

    if left.select(join_keys).dtypes != right.select(join_keys).dtypes:
        raise ValueError(
            f"The join keys {join_keys} must have the same types on both sides."
        )
    salt_cols = []
    left_hot_keys = _find_hot_keys(left, join_keys)
    right_hot_keys = _find_hot_keys(right, join_keys) if many_to_many else None
    if left_hot_keys is not None:
        left, right = _salt(left, right, join_keys, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys is not None:
        right, left = _salt(right, left, join_keys, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Prepare a join input that is likely to be much smaller than its source tables.

    Spark's estimate ignores rows removed by filters and aggregations. Materialising the input
    reveals its actual size; if it is small, a broadcast join avoids shuffling the other side.
    """
    return df if is_broadcastable(df) else materialize(df)


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the hash and bucket count of keys too large for one salt bucket, or ``None``.

    Key shares sum to 1, so there are fewer hot keys than buckets, whatever the size of ``df``.
    The result is materialised so that both sides of the join use the same sample.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(join_keys).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(xxhash64(*join_keys).alias("_key_hash")).count()
    key_share = col("count") / counts.agg(F.sum("count")).scalar()
    num_buckets = ceil(key_share * (shuffle_partitions * PIECES_PER_PARTITION))
    hot_keys = counts.filter((col("count") >= MIN_SAMPLED_ROWS) & (num_buckets > 1))
    bucket_counts = materialize(
        hot_keys.select("_key_hash", num_buckets.alias("_pieces"))
    )
    return None if bucket_counts.isEmpty() else bucket_counts


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: list[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed_df`` row, and replicate each ``other_df`` row for all its key's salts."""

    def with_bucket_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(*join_keys))
        return hashed_df.join(broadcast(hot_keys), "_key_hash", "left")

    # The partition id spreads out exact duplicates. Unlike a random number it does not depend on
    # row order, so a retried task assigns every row the same salt.
    atomic_cols = [
        field.name
        for field in skewed_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = zeroifnull(pmod(xxhash64(spark_partition_id(), *atomic_cols), "_pieces"))
    all_salts = explode(sequence(lit(0), zeroifnull(col("_pieces") - 1)))
    return (
        with_bucket_count(skewed_df).select(
            *skewed_df.columns, row_salt.alias(salt_col)
        ),
        with_bucket_count(other_df).select(
            *other_df.columns, all_salts.alias(salt_col)
        ),
    )
