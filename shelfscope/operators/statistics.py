"""Summary statistics, with exact quartiles at any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    signum,
    sqrt,
    stddev_samp,
    struct,
    var_samp,
    when,
    zeroifnull,
)

from shelfscope.functions.missing import finite
from shelfscope.functions.moments import weighted_mean, weighted_sum_of_squares
from shelfscope.functions.numeric import round_half_even
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DESCRIPTION = ("n", "mean", "std", "minimum", *QUARTILES, "maximum")

# Spark's exact percentile keeps a group's distinct values in one task's memory, so the histogram
# is compacted first if any group exceeds this limit.
MAX_HISTOGRAM_ROWS = 200_000
# Buckets per factor of e in each compaction pass. In the first, a factor of ten spans about 600.
# Each later pass splits a bucket into 2,048, and a final-pass bucket holds at most 4,096 doubles.
_RESOLUTIONS = (2**8, 2**19, 2**30, 2**41)
# Lower bound on the natural logarithm of any positive double.
_LOG_FLOOR = -746

# The rank error of an approximate quartile is at most the row count divided by this value.
APPROXIMATE_ACCURACY = 10_000
# A single task merges a group's sketches, so cap the number of input partitions.
_MAX_SKETCHES = 8_000


def describe(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact statistics for a numeric column, optionally grouped by ``by``.

    Returns ``num_nulls`` (null and non-finite values), ``n`` (finite values), ``mean``, the sample
    ``variance`` and ``std``, ``minimum``, the interpolated ``p25``, ``p50`` and ``p75``, and
    ``maximum``. The input is scanned once to build a histogram.
    """
    value = finite(col(column).cast("double")).alias("value")
    counts = df.groupBy(*by, value).agg(count("*").alias("weight"))
    # Pack the grouping columns into a struct to get a null-safe join key.
    group_key = (struct(*by) if by else lit(0)).alias("group")
    histogram = counts.select(
        group_key, "value", "weight", lit(0.0).alias("merged_squares")
    )
    return _summarise(_limit_histogram_size(histogram), by)


def describe_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Run ``describe`` on several columns in one pass, with one row each, keyed by ``label``."""
    summary = describe(unpivot_columns(df, columns, label), "value", [label])
    return fill_missing_groups(summary, label, columns)


def describe_approximately(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``DESCRIPTION`` statistics in one aggregation. Only quartiles are approximate."""
    value = finite(col(column).cast("double"))
    quartiles = percentile_approx(value, list(QUARTILES.values()), APPROXIMATE_ACCURACY)
    grouped = df.select(*by, column).coalesce(_MAX_SKETCHES).groupBy(*by)
    return grouped.agg(
        count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("minimum"),
        *_named_quartiles(quartiles),
        F.max(value).alias("maximum"),
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Cast the given columns to double and unpivot them into ``(label, value)`` rows."""
    numeric_df = df.select([col(name).cast("double") for name in columns])
    return numeric_df.unpivot([], list(columns), label, "value")


def fill_missing_groups(
    summary: DataFrame, label: str, groups: Sequence[str]
) -> DataFrame:
    """Return one row per ``label`` value in ``groups``, with zero counts for missing groups."""
    expected = create_local_dataframe(
        summary.sparkSession, zip(groups), f"{label} string"
    )
    count_columns = [
        name for name, data_type in summary.dtypes if data_type == "bigint"
    ]
    # Safe to broadcast: the summary has at most one row per expected group.
    return expected.join(broadcast(summary), label, "left").fillna(0, count_columns)


def column_statistics(columns: Sequence[str], *statistics: str) -> list[Column]:
    """Build the requested aggregates for each column, aliased as ``<statistic>_<column>``."""
    aggregates = {
        "mean": avg,
        "variance": var_samp,
        "stddev": stddev_samp,
        "num_nulls": lambda name: count_if(isnull(name)),
        "count_distinct": count_distinct,
    }
    return [
        aggregates[name](column).alias(f"{name}_{column}")
        for column in columns
        for name in statistics
    ]


def round_double_columns(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every ``double`` column using half-even rounding."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: round_half_even(col(name), places) for name in double_columns}
    )


def _named_quartiles(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def _summarise(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    value, weight = col("value"), col("weight")
    n = zeroifnull(F.sum(when(value.isNotNull(), weight)))
    sum_of_squares = weighted_sum_of_squares(value, weight) + F.sum("merged_squares")
    variance = when(n > 1, sum_of_squares / (n - 1))
    return histogram.groupBy([col("group")[name].alias(name) for name in by]).agg(
        (zeroifnull(F.sum(weight)) - n).alias("num_nulls"),
        n.alias("n"),
        weighted_mean(value, weight).alias("mean"),
        variance.alias("variance"),
        sqrt(variance).alias("std"),
        F.min(value).alias("minimum"),
        *_named_quartiles(percentile(value, list(QUARTILES.values()), weight)),
        F.max(value).alias("maximum"),
    )


def _limit_histogram_size(histogram: DataFrame) -> DataFrame:
    """Materialize the histogram and compact it until each group fits in one task's memory."""
    histogram = materialize(histogram)
    for resolution in _RESOLUTIONS:
        oversized = (
            histogram.groupBy("group").count().filter(col("count") > MAX_HISTOGRAM_ROWS)
        )
        if oversized.isEmpty():
            break
        histogram = materialize(_compact_histogram(histogram, resolution))
    return histogram


def _compact_histogram(histogram: DataFrame, resolution: int) -> DataFrame:
    """Collapse each bucket to its mean unless it contains a quartile, the minimum or the maximum.

    Bucketing preserves sort order, so unmerged values keep their ranks. The squared deviations
    lost by merging are accumulated in ``merged_squares`` to preserve the variance.
    """
    value, weight = col("value"), col("weight")
    magnitude = floor(log(F.abs(value)) * resolution) - _LOG_FLOOR * resolution
    bucket = signum(value).cast("long") * zeroifnull(magnitude)
    bucketed = histogram.withColumn("bucket", bucket)

    mean = greatest(F.min(value), least(F.max(value), weighted_mean(value, weight)))
    buckets = (
        bucketed.filter(value.isNotNull())
        .groupBy("group", "bucket")
        .agg(F.sum(weight).alias("weight"), mean.alias("bucket_mean"))
    )
    group_window = Window.partitionBy("group")
    end_rank = F.sum(weight).over(group_window.orderBy("bucket"))
    last_rank = F.sum(weight).over(group_window) - 1
    has_quantile = lit(False)
    for quantile in (0.0, *QUARTILES.values(), 1.0):
        rank = last_rank * quantile
        has_quantile |= (ceil(rank) >= end_rank - weight) & (floor(rank) < end_rank)
    mergeable_buckets = buckets.withColumn("needed", has_quantile).filter(
        ~col("needed")
    )

    bucket_means = materialize_for_join(
        mergeable_buckets.select("group", "bucket", "bucket_mean")
    )
    compacted_value = coalesce("bucket_mean", value)
    sum_of_squares = col("merged_squares") + weight * (value - compacted_value) ** 2
    return (
        skew_join(bucketed, bucket_means, ["group", "bucket"], "left")
        .groupBy("group", compacted_value.alias("value"))
        .agg(
            F.sum(weight).alias("weight"), F.sum(sum_of_squares).alias("merged_squares")
        )
    )
