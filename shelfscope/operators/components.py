"""Connected components of the product link graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, row_number, xxhash64

from shelfscope.functions.catalog import ALSO_VIEWED
from shelfscope.operators.joins import skew_join
from shelfscope.operators.kernels import component_roots, rebatch
from shelfscope.operators.related import links
from shelfscope.workspace import materialize

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_PIECE = 1_000_000


def group_linked_products(
    products: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Return each product's ``group_id`` (the smallest id in its component) and ``group_size``.

    Links are treated as undirected. Links to ids outside the catalogue are ignored.
    """
    catalog_ids = products.select(col("asin").alias("dst"))
    members = connected_components(
        skew_join(links(products, relation), catalog_ids, "dst", "left_semi")
    )
    groups = members.groupBy("label").agg(
        F.min("vertex").alias("group_id"), count("*").alias("group_size")
    )
    linked_products = skew_join(members, groups, "label").withColumnRenamed(
        "vertex", "asin"
    )
    return products.join(linked_products, "asin", "left").select(
        "asin",
        coalesce("group_id", "asin").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``vertex`` of the ``(src, dst)`` edges.

    Each step contracts the local components found within a task, then links those that share a
    vertex to form the next, smaller graph. The number of steps is logarithmic in the size of the
    graph and does not grow with its diameter.
    """
    levels = []
    for step in itertools.count():
        contracted = materialize(_contract(edges, step))
        levels.append(contracted.filter("chosen").select("vertex", "label"))
        cross_edges = contracted.filter(col("label") != col("root")).select(
            "label", "root"
        )
        if cross_edges.isEmpty():
            break
        # Range partitioning co-locates a vertex's edges but splits those of a high-degree vertex.
        edges = (
            cross_edges.toDF("src", "dst").repartitionByRange("src", "dst").distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = skew_join(level, labels.toDF("label", "merged"), "label", "left")
        final_label = coalesce("merged", "label").alias("label")
        labels = materialize(merged.select("vertex", final_label))
    return labels


def _contract(edges: DataFrame, step: int) -> DataFrame:
    """Return a row per vertex and local component, labelling each vertex with one of its roots."""
    batch_size = EDGES_PER_PIECE

    def find_local_roots(batches):
        return map(component_roots, rebatch(batches, batch_size))

    # Sort the edges so that a retried task produces the same batches.
    sorted_edges = edges.select("src", "dst").sortWithinPartitions("src", "dst")
    # Rehash at every step so that the ordering of the ids cannot slow convergence.
    root_window = Window.partitionBy("vertex").orderBy(
        xxhash64(lit(step), "root"), "root"
    )
    id_type = dict(edges.dtypes)["src"]
    return sorted_edges.mapInArrow(
        find_local_roots, f"vertex {id_type}, root {id_type}"
    ).withColumns(
        {
            "label": first("root").over(root_window),
            "chosen": row_number().over(root_window) == 1,
        }
    )
