"""Iterative value propagation over the product graph, in rounds (waves) until convergence.

An open link is an edge from an unresolved product (``waiting``) to its dependency (``asin``). It
delivers a ``value`` in wave ``arrival``, ``delay`` waves after the dependency is resolved. The
delay is 1, or more after path compression. Each resolved product records the ``wave`` in which it
was resolved and a ``value``, the mean over the links that resolved it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from shelfscope.functions.catalog import ALSO_VIEWED, entry_count, related_ids
from shelfscope.functions.missing import finite
from shelfscope.operators.components import connected_components
from shelfscope.operators.joins import is_broadcastable, skew_join
from shelfscope.operators.kernels import resolve_remaining_waves
from shelfscope.operators.related import links
from shelfscope.operators.reshape import create_local_dataframe, union_all
from shelfscope.workspace import RollingTable, materialize

# Prune links of resolved products after this many waves, or once the products cannot be broadcast.
RETIRE_AFTER_WAVES = 16
# A wave that resolves fewer products than this does not justify the overhead of a Spark job.
THIN_WAVE = 5_000
# Maximum number of links in a connected component that is resolved within a single task.
LINKS_PER_TASK = 200_000

_SETTLED = "asin string, wave int, value double"


def fill_prices_from_neighbors(
    products: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Impute each missing price with the neighbours' mean as soon as any neighbour has a price.

    ``fill_round`` is 0 for an original price, otherwise the wave in which it was imputed. Both
    ``fill_round`` and ``filled_price`` are null for products with no path to a priced product.
    """
    price = finite(col("price"))
    priced = products.select("asin", price.alias("value")).dropna()
    open_links = links(products.filter(price.isNull()), relation).toDF(
        "waiting", "asin"
    )
    imputed = _propagate(open_links, priced, wait_for_all=False)
    return products.join(imputed, "asin", "left").select(
        "asin", col("value").alias("filled_price"), col("wave").alias("fill_round")
    )


def prune_isolated_products(products: DataFrame) -> DataFrame:
    """Iteratively find products that have relations but no link to a remaining product.

    Each round of removals can isolate more products. ``removed_in_round`` is 1-based.
    """
    candidates = materialize(_find_prune_candidates(products))
    isolated = candidates.filter(array_size("targets") == 0).select(
        "asin", lit(0.0).alias("value")
    )
    open_links = candidates.select("asin", explode("targets")).toDF("waiting", "asin")
    removed = _propagate(open_links, isolated, wait_for_all=True)
    return removed.select("asin", (col("wave") + 1).alias("removed_in_round"))


def _find_prune_candidates(products: DataFrame) -> DataFrame:
    """Return products that could become isolated, with their distinct targets in the catalogue.

    A product is excluded if it links to itself or to a product without relations, which is never
    removed. Each collected set is bounded by the size of that product's own related lists.
    """
    has_relations = entry_count(col("related")) > 0
    edges = products.filter(has_relations).select(
        "asin", explode_outer(related_ids(col("related"))).alias("dst")
    )
    catalog = products.select(
        col("asin").alias("dst"), has_relations.alias("removable")
    )
    permanent_link_count = count_if(~col("removable") | (col("dst") == col("asin")))
    targets = collect_set(when(col("removable"), col("dst")))
    return (
        skew_join(edges, catalog, "dst", "left")
        .groupBy("asin")
        .agg(permanent_link_count.alias("anchors"), targets.alias("targets"))
        .filter(col("anchors") == 0)
        .drop("anchors")
    )


def _propagate(
    open_links: DataFrame, seeds: DataFrame, wait_for_all: bool
) -> DataFrame:
    """Return ``seeds`` as wave 0, plus every product resolved through any or all of its links.

    Each iteration joins against the recently resolved products. When progress slows, connected
    components that fit in one task are resolved there, and larger ones are path-compressed. This
    avoids running one Spark job per link of a long chain. There is no iteration limit.
    """
    results, link_versions = [], RollingTable()
    recent = [materialize(seeds.select("asin", lit(0).alias("wave"), "value"))]
    null_cols = {"arrival": lit(None).cast("int"), "value": lit(None).cast("double")}
    open_links = _with_link_stats(open_links.withColumns({"delay": lit(1)} | null_cols))
    # min_wave is a lower bound on the wave in which any pending product can be resolved.
    min_wave, next_compression = 1, 1
    for iteration in itertools.count(1):
        updates = materialize(
            _compute_candidate_updates(
                open_links, union_all(recent), min_wave, wait_for_all
            )
        )
        next_wave = col("wave") + col("final").cast("int")
        resolved_count, min_wave = updates.agg(
            count_if("final"), F.min(next_wave)
        ).first()
        if min_wave is None:
            break
        recent.append(updates.filter("final").drop("final"))
        resolved = union_all(recent)
        should_compress = resolved_count < THIN_WAVE and iteration >= next_compression
        if (
            not should_compress
            and len(recent) <= RETIRE_AFTER_WAVES
            and is_broadcastable(resolved)
        ):
            continue

        results.append(materialize(resolved) if len(recent) > 2 else resolved)
        recent = [create_local_dataframe(seeds.sparkSession, [], _SETTLED)]
        open_links = _resolve_links(open_links, results[-1])
        if wait_for_all:
            # Links that arrived before min_wave cannot be a product's last arrival, so drop them.
            open_links = open_links.filter(
                isnull("arrival") | (col("arrival") >= min_wave)
            )
        if should_compress:
            small_results, remaining_links = _resolve_small_components(
                materialize(open_links), wait_for_all
            )
            results.append(small_results)
            if remaining_links is None:
                break
            open_links = _compress_chains(remaining_links)
            next_compression = 2 * iteration + RETIRE_AFTER_WAVES
        open_links = link_versions.advance(_with_link_stats, open_links)
    return union_all(results + recent)


def _with_link_stats(open_links: DataFrame) -> DataFrame:
    """Add each product's link count and minimum delay. Its related lists bound the window size."""
    window = Window.partitionBy("waiting")
    stats = {"links": count("*"), "least_delay": F.min("delay")}
    return open_links.withColumns(
        {name: stat.over(window) for name, stat in stats.items()}
    )


def _resolve_links(open_links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Set the arrival and value of links to ``resolved`` products and drop their outgoing links."""
    joined = skew_join(
        open_links, resolved.withColumnRenamed("value", "sent"), "asin", "left"
    )
    arrival = coalesce("arrival", col("wave") + col("delay"))
    updated = joined.withColumns(
        {"arrival": arrival, "value": coalesce("value", "sent")}
    )
    resolved_ids = resolved.filter(col("wave") > 0).select(col("asin").alias("waiting"))
    return updated.select(open_links.columns).join(resolved_ids, "waiting", "left_anti")


def _compute_candidate_updates(
    open_links: DataFrame, resolved: DataFrame, min_wave: int, wait_for_all: bool
) -> DataFrame:
    """Derive waves and values from arrived links; mark ``final`` if no link can change them."""
    arrived = _resolve_links(open_links, resolved).filter(isnotnull("arrival"))
    candidate_wave = (F.max if wait_for_all else F.min)("arrival").over(
        Window.partitionBy("waiting")
    )
    grouped = arrived.withColumn("wave", candidate_wave).groupBy("waiting", "wave")
    all_arrived = count("*") == F.max("links")
    is_earliest_possible = col("wave") < min_wave + F.max("least_delay")
    updates = grouped.agg(
        avg(when(col("arrival") == col("wave"), col("value"))).alias("value"),
        (all_arrived if wait_for_all else all_arrived | is_earliest_possible).alias(
            "final"
        ),
    ).withColumnRenamed("waiting", "asin")
    return updates.filter("final") if wait_for_all else updates


def _resolve_small_components(
    open_links: DataFrame, wait_for_all: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the final results of small connected components and the links of any large ones.

    Components with no arrived links can never change and are dropped.
    """
    components = connected_components(
        open_links.select("waiting", "asin").toDF("src", "dst")
    )
    labelled = materialize(
        open_links.join(components.toDF("waiting", "label"), "waiting")
    )
    fits_in_task = (count("*") <= LINKS_PER_TASK).alias("fits")
    stats = labelled.groupBy("label").agg(
        fits_in_task, count("arrival").alias("arrived")
    )
    active = materialize(stats.filter(col("arrived") > 0))
    small = active.filter("fits")
    large = active.filter(~col("fits"))

    groups = skew_join(labelled, small, "label", "left_semi").groupBy("label")
    resolved = groups.applyInArrow(
        lambda group: resolve_remaining_waves(group, wait_for_all), _SETTLED
    )
    if large.isEmpty():
        return resolved, None
    return resolved, materialize(
        skew_join(labelled, large, "label", "left_semi").drop("label")
    )


def _compress_chains(open_links: DataFrame) -> DataFrame:
    """Compress paths by bypassing products that only forward the value of a single dependency.

    Applies pointer jumping until no more pointers reach a chain's end; the rest lead into cycles.
    """
    has_single_link = (F.min("asin") == F.max("asin")) & (
        F.min("delay") == F.max("delay")
    )
    pointers = open_links.groupBy("waiting").agg(
        F.min("asin").alias("asin"),
        F.min("delay").alias("delay"),
        (has_single_link & (count("arrival") == 0)).alias("moved"),
    )

    def follow_pointers(edges: DataFrame, successors: DataFrame) -> DataFrame:
        next_hop = successors.select("waiting", "asin", "delay").toDF(
            "asin", "next", "further"
        )
        updates = {
            "asin": coalesce("next", "asin"),
            "delay": col("delay") + zeroifnull("further"),
            "moved": isnotnull("next"),
        }
        joined = skew_join(edges, next_hop, "asin", "left")
        return joined.withColumns(updates).select(edges.columns)

    versions = RollingTable()
    pointers = versions.advance(pointers.where, "moved")
    prev_moved_count = None
    while (moved_count := pointers.filter("moved").count()) not in (
        0,
        prev_moved_count,
    ):
        pointers = versions.advance(follow_pointers, pointers, pointers)
        prev_moved_count = moved_count
    return follow_pointers(open_links, pointers.filter(~col("moved")))
