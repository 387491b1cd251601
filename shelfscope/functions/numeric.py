"""Rounding and percentage helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

# Differences below this are floating-point noise that depends on the order of summation.
ZERO_TOLERANCE = 1e-9


def round_half_even(number: Column, places: int = 2) -> Column:
    """Round half to even, treating values within ``ZERO_TOLERANCE`` of a midpoint as ties."""
    scale = 10.0**places
    scaled = number * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - nearest_half) <= ZERO_TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
    # Adding zero turns -0.0 into 0.0.
    return rint(snapped) / scale + 0.0


def snap_to_zero(number: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with exactly 0."""
    return when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
