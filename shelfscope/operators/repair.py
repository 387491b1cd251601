"""Deduplicate the raw catalogue by ASIN and remove dangling product references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfscope.functions.catalog import related_ids
from shelfscope.functions.missing import null_if_missing
from shelfscope.operators.decoding import decoded
from shelfscope.operators.joins import skew_join
from shelfscope.operators.related import relation_edges
from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.schemas import NESTED_COLUMNS, PRODUCTS_RAW
from shelfscope.workspace import materialize


class RawCatalog:
    """Raw listings, materialized once with a row id and a decode-success flag per nested column."""

    def __init__(self, listings: DataFrame) -> None:
        decode_flags = {
            f"{name}_decodes": decoded(name).isNotNull() for name in NESTED_COLUMNS
        }
        indexed = listings.withColumn("listing", monotonically_increasing_id())
        self._listings = materialize(with_pushdown_barrier(indexed, decode_flags))
        self._winners = materialize(self._best_per_id())

    def repaired(self) -> DataFrame:
        """Return one typed row per ASIN with ``source_rows`` and ``removed_ids`` counts.

        Removes dangling ids from the related lists, drops empty lists and sets empty maps to null.
        """
        typed = self._winners.withColumns(
            {name: decoded(name) for name in NESTED_COLUMNS}
        )
        valid_ids = self._winners.select(col("asin").alias("dst"))
        edges = skew_join(
            relation_edges(typed), valid_ids, "dst", "left_semi"
        ).repartition("src")
        ordered_ids = sort_array(collect_list(struct("position", "dst")))["dst"].alias(
            "ids"
        )
        related_lists = edges.groupBy("src", "relation").agg(ordered_ids)
        entries = sort_array(collect_list(struct("relation", "ids")))
        related_maps = related_lists.groupBy(col("src").alias("asin")).agg(
            map_from_entries(entries).alias("working"),
            F.sum(size("ids")).alias("kept_ids"),
        )
        original_count = zeroifnull(array_size(related_ids(col("related"))))
        repaired_cols = {
            "related": col("working"),
            "removed_ids": original_count - zeroifnull("kept_ids"),
        }
        joined = typed.join(related_maps, "asin", "left").withColumns(repaired_cols)
        return joined.select(*PRODUCTS_RAW.columns, "source_rows", "removed_ids")

    def dropped(self) -> DataFrame:
        """Return the rejected listings in raw form, each with a rejection ``reason``."""
        rejected = self._listings.join(self._winners, "listing", "left_anti")
        is_missing_asin = null_if_missing(
            col("asin"), PRODUCTS_RAW.schema["asin"].dataType
        ).isNull()
        reason = (
            when(is_missing_asin, "missing_asin")
            .otherwise("repeated_asin")
            .alias("reason")
        )
        return rejected.select(*PRODUCTS_RAW.columns, reason)

    def undecodable_cells(self) -> DataFrame:
        """Return the raw ``text`` of every non-missing nested value that fails to decode."""
        malformed_cols = [
            when(~col(f"{f.name}_decodes"), null_if_missing(col(f.name), f.dataType))
            for f in PRODUCTS_RAW.select(NESTED_COLUMNS).schema
        ]
        malformed_df = self._listings.select("asin", *malformed_cols).toDF(
            "asin", *NESTED_COLUMNS
        )
        return malformed_df.unpivot("asin", None, "column_name", "text").dropna(
            subset="text"
        )

    def _best_per_id(self) -> DataFrame:
        """Keep the row with the fewest nulls per ASIN; break ties by ascending values, nulls last."""
        values = {
            f.name: null_if_missing(col(f.name), f.dataType)
            for f in PRODUCTS_RAW.schema
        }
        values |= {
            name: when(col(f"{name}_decodes"), col(name)) for name in NESTED_COLUMNS
        }
        cleaned = self._listings.withColumns(values).filter(isnotnull("asin"))
        non_key_cols = PRODUCTS_RAW.columns[1:]
        null_count = sum(isnull(name).cast("int") for name in non_key_cols)
        sort_keys = [key for name in non_key_cols for key in (isnull(name), name)]
        best_row = F.min(struct(null_count, *sort_keys, "listing")).alias("best")
        deduplicated = cleaned.groupBy("asin").agg(
            best_row, count("*").alias("source_rows")
        )
        best_fields = [f"best.{name}" for name in (*non_key_cols, "listing")]
        return deduplicated.select("asin", *best_fields, "source_rows")
