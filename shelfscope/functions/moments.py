"""Weighted statistics over pre-aggregated rows.

These let a job aggregate a hot key to one row before a join and still compute statistics for
the underlying rows without shuffling them. Rows with a null weight are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    nullif,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def weighted_comoment(x: Column, y: Column, weight: Column) -> Column:
    """Sum ``weight * (x - mean x) * (y - mean y)``. x and y must be null in the same rows.

    ``weight * (x - mean x)`` sums to zero, so the result is its covariance with y times the row
    count. Spark computes covariance from deviations, which avoids the precision loss of summing
    raw squares.
    """
    covariance = covar_pop(weight * x, y) - weighted_mean(x, weight) * covar_pop(
        weight, y
    )
    return count(weight * x) * covariance


def weighted_sum_of_squares(value: Column, weight: Column) -> Column:
    """Compute the weighted sum of squared deviations from the mean, or 0 if there are no values."""
    return greatest(weighted_comoment(value, value, weight), lit(0.0))


def summarize_values(value: Column) -> Column:
    """Aggregate a group's values into the summary struct used by ``paired_correlation``."""
    return _build_summary_struct(
        count(value), avg(value), var_pop(value), F.min(value), F.max(value)
    )


def summarize_single_value(value: Column) -> Column:
    """Build the ``summarize_values`` struct for a single value."""
    return _build_summary_struct(
        value.isNotNull().cast("long"), value, lit(0.0), value, value
    )


def paired_correlation(x_stats: Column, y_stats: Column) -> Column:
    """Compute Pearson correlation over the per-row Cartesian products of the summarised values.

    The pairs are never materialised. Returns null if either side is constant.
    """
    pair_count = nullif(x_stats["n"].cast("double") * y_stats["n"], lit(0.0))

    def root_sum_of_squares(stats: Column) -> Column:
        paired_stats = when(pair_count.isNotNull(), stats)
        sum_squares = weighted_sum_of_squares(stats["mean"], pair_count) + F.sum(
            pair_count * stats["variance"]
        )
        return when(
            F.min(paired_stats["low"]) < F.max(paired_stats["high"]), sqrt(sum_squares)
        )

    comoment = weighted_comoment(x_stats["mean"], y_stats["mean"], pair_count)
    correlation = try_divide(
        comoment, root_sum_of_squares(x_stats) * root_sum_of_squares(y_stats)
    )
    return signum(correlation) * least(F.abs(correlation), lit(1.0))


def _build_summary_struct(
    n: Column, mean: Column, variance: Column, low: Column, high: Column
) -> Column:
    return struct(
        n.alias("n"),
        mean.alias("mean"),
        variance.alias("variance"),
        low.alias("low"),
        high.alias("high"),
    )
