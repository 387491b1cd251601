"""Deterministic hash-based splits that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from shelfscope.functions.missing import finite

SEED = 102
TRAIN_FRACTION = 0.75
FIT, VALIDATION = "fit", "validation"

_NUM_BUCKETS = 256


def uniform_hash(keys: Sequence[Column | str], seed: int) -> Column:
    """Hash the keys and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def with_split(
    examples: DataFrame, fit_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing ``example_id``. Adding or removing other rows never changes it."""
    if not 0 <= fit_share <= 1:
        raise ValueError(
            f"The share to fit on must lie between 0 and 1, not {fit_share}."
        )
    split = when(uniform_hash(["example_id"], seed) < fit_share, FIT).otherwise(
        VALIDATION
    )
    return examples.withColumn("split", split)


def content_id() -> Column:
    """Return a content hash of ``features`` and ``overall``, so duplicate examples share an id.

    NaN and infinite values are treated as null. Adding zero normalizes -0.0 to 0.0.
    """
    features = transform("features", lambda x: finite(x) + 0.0)
    return xxhash64(to_json(struct(features, finite(col("overall")) + 0.0)))


def split_by_content(
    examples: DataFrame, fit_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return ``features``, ``overall`` and ``split``, replacing non-finite values with null.

    Duplicate examples get the same split, which prevents leakage into the validation set.
    """
    cleaned = examples.select(
        content_id().alias("example_id"),
        transform("features", finite).alias("features"),
        finite(col("overall")).alias("overall"),
    )
    return with_split(cleaned, fit_share, seed).drop("example_id")


def hash_bucket(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys into a fixed number of buckets. Equal keys map to the same bucket."""
    return floor(uniform_hash(keys, seed) * _NUM_BUCKETS)


def select_holdout_buckets(
    bucket_sizes: Mapping[int, int], fraction: float
) -> list[int]:
    """Greedily select buckets totalling at most ``fraction`` of the rows, given their row counts.

    A plain hash threshold would miss the target badly on skewed data, e.g. if one key held a
    third of the rows. Instead, buckets that exceed the remaining capacity are skipped.
    """
    remaining_capacity = fraction * sum(bucket_sizes.values())
    selected = []
    for bucket, row_count in sorted(bucket_sizes.items()):
        if row_count <= remaining_capacity:
            selected.append(bucket)
            remaining_capacity -= row_count
    return selected
