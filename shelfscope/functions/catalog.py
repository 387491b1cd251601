"""Column expressions that extract values from nested product columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    flatten,
    forall,
    get,
    lit,
    map_keys,
    map_values,
    nullif,
    sort_array,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

ALSO_VIEWED = "also_viewed"
UNKNOWN_TITLE = "unknown"


def first_category(categories: Column) -> Column:
    """Return the root of the first category path, even if empty, or null if missing."""
    return get(get(categories, 0), 0)


def top_category(categories: Column) -> Column:
    """Return the root of the first category path, or null if it is missing or empty."""
    return nullif(first_category(categories), lit(""))


def category_nodes(categories: Column) -> Column:
    """Return a product's distinct category nodes, including ancestors, as paths from the root.

    Each path is truncated before its first null or empty name.
    """

    def get_valid_prefixes(path: Column) -> Column:
        prefixes = transform(path, lambda _, index: F.slice(path, 1, index + 1))
        return F.filter(
            prefixes, lambda prefix: forall(prefix, lambda name: name != "")
        )

    # Compare adjacent sorted elements, because array_distinct is quadratic on nested arrays.
    def deduplicate_sorted(nodes: Column) -> Column:
        return F.filter(
            nodes, lambda node, index: ~node.eqNullSafe(get(nodes, index - 1))
        )

    sorted_nodes = sort_array(
        flatten(transform(array_compact(categories), get_valid_prefixes))
    )
    return flatten(transform(array(sorted_nodes), deduplicate_sorted))


def related_ids(related: Column, relation: str | None = None) -> Column:
    """Return the non-null ids for ``relation`` (all relations by default), keeping duplicates."""
    if relation is not None:
        return array_compact(try_element_at(related, lit(relation)))
    return array_compact(flatten(array_compact(map_values(related))))


def entry_count(mapping: Column) -> Column:
    """Return the number of entries in a map, or 0 if it is null."""
    return zeroifnull(array_size(map_keys(mapping)))


def fill_missing_title(title: Column) -> Column:
    """Replace a null or empty title with ``unknown``. Whitespace is not trimmed."""
    return when(title != "", title).otherwise(UNKNOWN_TITLE)
