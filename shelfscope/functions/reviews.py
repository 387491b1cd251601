"""Extract vote counts and years from raw review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    octet_length,
    substring,
    substring_index,
    try_add,
    when,
)

from shelfscope.functions.missing import finite

# Review years have a fixed length (one sidereal year) and are counted from the Unix epoch.
SECONDS_PER_YEAR = 31558149.7632
EPOCH_YEAR = 1970

_VOTES_PATTERN = r"\A\[[0-9]{1,9}, [0-9]{1,9}\]\z"


def helpful_votes(text: Column) -> Column:
    """Extract the helpful count from ``[helpful, total]``. Any other format returns null."""
    return substring_index(_extract_vote_pair(text), ", ", 1).cast("long")


def total_votes(text: Column) -> Column:
    """Extract the total count from ``[helpful, total]``. Any other format returns null."""
    return substring_index(_extract_vote_pair(text), ", ", -1).cast("long")


def review_year(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a fixed-length year.

    The result is independent of time zone and can lag the calendar year by hours.
    """
    return try_add(floor(finite(epoch_seconds) / SECONDS_PER_YEAR), lit(EPOCH_YEAR))


def _extract_vote_pair(text: Column) -> Column:
    return when(
        text.rlike(_VOTES_PATTERN), substring(text, lit(2), octet_length(text) - 2)
    )
