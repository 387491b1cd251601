"""Tests for the raw input repair job. Malformed product records are synthetic."""

import math

from shelfscope.jobs.catalog_reports import rating_report
from shelfscope.jobs.repair import repair_inputs
from shelfscope.schemas import PRODUCTS_RAW, REVIEWS
from shelfscope.sources.store import Store
from tests.helpers import assert_same_rows, write_table


def test_every_row_is_kept_or_quarantined(spark, tmp_path):
    related = "{'x': ['B', 'Z', 'A', 'B'], 'y': []}"
    raw_products = [
        {"asin": "A", "title": "b", "price": 1.0, "related": related},
        {
            "asin": "A",
            "title": "a",
            "price": math.nan,
            "related": "{'x': ['Z'",
            "brand": "N/A",
        },
        {"asin": "B", "title": "b", "related": "{'x': ['Z']}"},
        {"asin": "B", "title": "b", "related": "{'x': ['Z']}"},
        {"asin": "B", "brand": "a", "related": "{'x': ['A']}"},
        {"asin": "null", "title": "no id"},
    ]
    reviews = [{"asin": asin, "overall": 4.0} for asin in ("A", "A", "a", None)]
    store = Store(spark, f"{tmp_path}/out")
    summary_df = repair_inputs(
        spark,
        write_table(tmp_path / "reviews", REVIEWS, reviews),
        write_table(tmp_path / "listings", PRODUCTS_RAW, raw_products),
        store.folder,
    )

    def assert_saved_rows(table_name, columns, expected):
        assert_same_rows(
            spark.read.parquet(store.path(table_name)).select(columns).collect(),
            expected,
        )

    expected = [("A", 2, "b", 1.0, None, 3, 1, 2), ("B", 3, "b", None, None, 0, 1, 0)]
    assert_same_rows(summary_df.collect(), expected)
    assert_saved_rows(
        "products", ["asin", "related"], [("A", {"x": ["B", "A", "B"]}), ("B", None)]
    )
    duplicates = [(asin, "repeated_asin") for asin in "ABB"]
    assert_saved_rows(
        "quarantined_products",
        ["asin", "reason"],
        [*duplicates, ("null", "missing_asin")],
    )
    unmatched_reviews = [("a", "unknown_asin"), (None, "missing_asin")]
    assert_saved_rows("quarantined_reviews", ["asin", "reason"], unmatched_reviews)
    assert_saved_rows("undecodable_cells", "*", [("A", "related", "{'x': ['Z'")])

    repaired_paths = store.path("reviews"), store.path("products")
    assert (
        rating_report(spark, *repaired_paths, f"{tmp_path}/report").first().count_total
        == 2
    )
