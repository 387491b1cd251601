"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfscope.operators.joins import estimate_size_bytes
from shelfscope.workspace import materialize

# A table in this size range is often a single Parquet row group, which only one task can read.
_REPARTITION_BYTES_RANGE = range(2**21, 2**25)
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table to parallelise expensive work. Large tables have enough splits."""
    if estimate_size_bytes(docs) not in _REPARTITION_BYTES_RANGE:
        return docs
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if 2 * len(docs.inputFiles()) < parallelism
        else docs
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that sends text to Python, using Arrow batches of a few megabytes.

    Each task holds several copies of a batch off-heap, and the default batch limit is 64 MB.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(_BATCH_BYTES_SETTING)
    conf.set(_BATCH_BYTES_SETTING, "6m")
    try:
        return materialize(df)
    finally:
        conf.set(_BATCH_BYTES_SETTING, original_limit)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: Column,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates like a window, without moving a whole group into one partition.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated only to salts it uses.
    If the aggregate condition ``having`` is given, only rows of matching groups are returned.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    condition = (lit(True) if having is None else having).alias("_wanted")
    groups = salted.groupBy(key).agg(
        collect_set("_salt").alias("_salt"), condition, *agg_exprs
    )
    replicated = groups.filter("_wanted").withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_wanted")
