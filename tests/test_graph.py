"""Test the iterative graph jobs against brute-force implementations."""

import itertools
import math
import random
from statistics import fmean
from unittest import mock

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    least,
    lit,
    md5,
    when,
)

from shelfscope.operators import components, propagation
from shelfscope.plans import graph
from shelfscope.schemas import PRODUCTS
from shelfscope.workspace import RollingTable
from tests.helpers import assert_same_rows, read_rows, write_tables


@pytest.fixture(scope="module")
def tangled_shop(tmp_path_factory):
    """Build a chain with shortcuts, a cycle, a hub and a sparse random graph with dangling edges."""
    rng = random.Random(4)

    def make_product(asin, *also_viewed, price=None):
        return {
            "asin": asin,
            "price": price,
            "related": {"also_viewed": list(also_viewed)},
        }

    products = [
        make_product("chain0", "nowhere", price=8.0),
        *(
            make_product(f"chain{i}", f"chain{i - 1}", f"chain{i - 1}")
            for i in range(1, 20)
        ),
        make_product("shortcut", "chain1", "chain9", "chain18"),
        *(make_product(f"cycle{i}", f"cycle{(i + 1) % 3}") for i in range(3)),
        make_product("held", "chain3", "cycle0"),
        make_product("own", "own", "nowhere"),
        *(make_product(f"fan{i}", "r0") for i in range(150)),
    ]
    for i in range(300):
        also_viewed = [f"r{rng.randrange(330)}" for _ in range(rng.randrange(3))]
        price = rng.choice([None, math.nan, 0.0, i / 7])
        products.append(make_product(f"r{i}", *also_viewed, price=price))
    return write_tables(tmp_path_factory.mktemp("tangled"), products=products)


@pytest.fixture(
    params=["shop", "awkward_shop", "empty_shop", "tangled_shop", "large", "thick"]
)
def data_dir(request, monkeypatch):
    if request.param.endswith("shop"):
        return request.getfixturevalue(request.param)
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    else:
        monkeypatch.setattr(propagation, "THIN_WAVE", 0)
    return request.getfixturevalue("tangled_shop")


def also_viewed_adjacency(products):
    known_asins = {product["asin"] for product in products}
    return {
        p["asin"]: [
            id_
            for id_ in (p["related"] or {}).get("also_viewed") or []
            if id_ in known_asins
        ]
        for p in products
    }


def test_connected_components_match_brute_force(spark, data_dir):
    adjacency = also_viewed_adjacency(read_rows(data_dir, PRODUCTS))
    component_by_asin = {asin: {asin} for asin in adjacency}
    for asin, neighbors in adjacency.items():
        merged = component_by_asin[asin].union(
            *(component_by_asin[neighbor] for neighbor in neighbors)
        )
        component_by_asin |= dict.fromkeys(merged, merged)
    expected = [
        (asin, min(component), len(component))
        for asin, component in component_by_asin.items()
    ]
    assert_same_rows(graph.also_viewed_groups(spark, data_dir).collect(), expected)


def test_connected_components_converge_in_logarithmic_steps_on_long_chain(
    spark, as_if_large, monkeypatch
):
    contract_spy = mock.Mock(wraps=components._contract)
    monkeypatch.setattr(components, "_contract", contract_spy)
    endpoints = [md5((col("id") + offset).cast("string")) for offset in (0, 1)]
    components_df = components.connected_components(
        spark.range(5000).select(endpoints).toDF("src", "dst")
    )
    assert components_df.agg(count("*"), count_distinct("label")).first() == (5001, 1)
    assert contract_spy.call_count <= 2 * math.log2(5000)


def test_price_fill_and_pruning_propagate_to_end_of_long_chain(spark, tmp_path):
    chain = [
        {"asin": str(i), "related": {"also_viewed": [str(i - 1)]}} for i in range(3000)
    ]
    chain[0]["price"] = 4.0
    data_dir = write_tables(tmp_path, products=chain)
    assert ("2999", 4.0, 2999) in graph.neighbor_price_fill(spark, data_dir).collect()
    assert ("2999", 3000) in graph.prune_dangling_products(spark, data_dir).collect()


def test_propagation_takes_logarithmic_steps_on_long_chain_in_giant_component(
    spark, monkeypatch
):
    materialize_spy = mock.Mock(wraps=propagation.materialize)
    monkeypatch.setattr(propagation, "materialize", materialize_spy)
    advance_spy = mock.create_autospec(
        RollingTable.advance, side_effect=RollingTable.advance
    )
    monkeypatch.setattr(RollingTable, "advance", advance_spy)
    node_id = col("id")
    fan_in = propagation.LINKS_PER_TASK
    also_viewed = when(node_id < 3000, array(node_id - 1)).otherwise(lit([2998, 2999]))
    products = spark.range(3000 + fan_in).select(
        node_id.cast("string").alias("asin"),
        when(node_id == 0, 4.0).alias("price"),
        create_map(lit("also_viewed"), also_viewed.cast("array<string>")).alias(
            "related"
        ),
    )
    position = col("asin").cast("int")
    filled_df = propagation.fill_prices_from_neighbors(products)
    matches_expected = (col("fill_round") == least(position, lit(2999))) & (
        col("filled_price") == 4
    )
    assert filled_df.filter(matches_expected).count() == 3000 + fan_in
    removed_df = propagation.prune_isolated_products(products)
    matches_expected = col("removed_in_round") == least(position, lit(3000)) + 1
    assert removed_df.filter(matches_expected).count() == 3000 + fan_in
    assert materialize_spy.call_count + advance_spy.call_count <= 2 * (
        math.log2(3000) + 15
    )


def test_price_fill_matches_brute_force(spark, data_dir):
    products = read_rows(data_dir, PRODUCTS)
    adjacency = also_viewed_adjacency(products)
    priced_products = [
        p for p in products if p["price"] is not None and math.isfinite(p["price"])
    ]
    filled = {p["asin"]: (p["price"], 0) for p in priced_products}
    for iteration in itertools.count(1):
        neighbor_prices = {
            a: [filled[b][0] for b in adjacency[a] if b in filled]
            for a in adjacency.keys() - filled
        }
        if not any(neighbor_prices.values()):
            break
        filled |= {
            asin: (fmean(prices), iteration)
            for asin, prices in neighbor_prices.items()
            if prices
        }
    expected = [(asin, *filled.get(asin, (None, None))) for asin in adjacency]
    assert_same_rows(graph.neighbor_price_fill(spark, data_dir).collect(), expected)


def test_pruning_matches_brute_force(spark, data_dir):
    remaining = {p["asin"]: p["related"] for p in read_rows(data_dir, PRODUCTS)}
    expected = []
    for iteration in itertools.count(1):
        dangling_asins = [
            asin
            for asin, related in remaining.items()
            if related
            and not any(
                id_ in remaining for ids in related.values() for id_ in ids or []
            )
        ]
        if not dangling_asins:
            break
        for asin in dangling_asins:
            del remaining[asin]
            expected.append((asin, iteration))
    assert_same_rows(graph.prune_dangling_products(spark, data_dir).collect(), expected)
