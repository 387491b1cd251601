"""Test saved reports against hand-computed values."""

import csv
import logging
from pathlib import Path

import pytest

from shelfscope import cli
from shelfscope.jobs import catalog_reports, review_reports
from shelfscope.jobs.all_reports import run_all_reports
from shelfscope.plans import reports_sql
from shelfscope.schemas import (
    EXPORT_NAMES,
    PRODUCT_PROCESSED,
    PRODUCTS,
    PRODUCTS_RAW,
    REVIEWS,
    TEST_EXAMPLES,
    TRAIN_EXAMPLES,
    InputError,
)
from shelfscope.sources.reports import load_report
from shelfscope.sources.store import Store
from shelfscope.sources.tables import table_path
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    read_rows,
    stopping_before_commit,
    write_tables,
)

PRODUCT_ROWS = [
    dict(
        zip(
            ["asin", "price", "title", "categories", "sales_rank", "related"],
            row,
            strict=True,
        )
    )
    for row in [
        (
            "A",
            10.0,
            "Red  Piano",
            [["Books", "Art"]],
            {"Books": 5},
            {"also_viewed": list("BBCDZ")},
        ),
        ("B", 20.0, "", [[""]], {"Toys": 7, "Books": 9}, {"also_viewed": ["Z"]}),
        ("C", None, None, None, None, None),
        (
            "D",
            80.0,
            "unknown",
            [["Books"]],
            {},
            {"also_viewed": [], "also_bought": ["A"]},
        ),
        ("E", 30.0, "Rice", [["Toys"]], {"Toys": 3}, {"also_viewed": ["C"]}),
    ]
]
REVIEW_ROWS = [
    dict(
        zip(
            ["reviewer_id", "asin", "helpful", "overall", "unix_review_time"],
            row,
            strict=True,
        )
    )
    for row in [
        ("u1", "A", "[1, 2]", 5.0, 1388534400.0),
        ("u1", "A", "[0, 0]", 3.0, 1404172800.0),
        ("u2", "B", "[2, 5]", 2.0, 1404172800.0),
        ("u2", "D", "[0, 1]", None, 1404172800.0),
        ("u3", "Z", "[3, 3]", 4.0, 1341100800.0),
        (None, "C", "[0, 0]", 1.0, 1341100800.0),
    ]
]


def get_input_paths(data_dir):
    tables = (REVIEWS, PRODUCTS, PRODUCT_PROCESSED, TRAIN_EXAMPLES, TEST_EXAMPLES)
    return [table_path(data_dir, table) for table in tables]


def as_raw(product):
    return {
        k: repr(v) if isinstance(v, (list, dict)) else v for k, v in product.items()
    }


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    raw_products = map(as_raw, PRODUCT_ROWS)
    return write_tables(
        data_dir, reviews=REVIEW_ROWS, products=PRODUCT_ROWS, products_raw=raw_products
    )


@pytest.fixture
def saved(spark, small_shop, tmp_path):
    def run_and_load_report(job, *tables, data_dir=small_shop):
        job(
            spark, *[table_path(data_dir, table) for table in tables], f"{tmp_path}/out"
        )
        return load_report(spark, f"{tmp_path}/out")

    return run_and_load_report


def test_reviewer_report(saved):
    report = saved(review_reports.reviewer_report, REVIEWS)
    expected_metrics = (
        "number_products_rated avg_ratings reviewing_since helpful_votes total_votes"
    )
    assert " ".join(report) == expected_metrics
    assert " ".join(report["avg_ratings"]) == "count mean std min 25% 50% 75% max"
    assert list(report["avg_ratings"].values()) == [3, 3.33, 1.15, 2, 3, 4, 4, 4]
    expected_year_stats = [3, 2013, 1, 2012, 2012.5, 2013, 2013.5, 2014]
    assert list(report["reviewing_since"].values()) == expected_year_stats


def test_quality_audit(saved, caplog):
    caplog.set_level(logging.INFO, "shelfscope")
    report = saved(review_reports.quality_audit, REVIEWS, PRODUCTS_RAW)
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert (
        report["q1"]["reviews"]["reviewerID"],
        report["q1"]["products"]["title"],
    ) == (16.67, 40)
    assert report["q3"] == {"mean": 35, "std": 31.09, "min": 10, "50%": 25, "max": 80}
    assert list(report["q4"].items()) == [("Books", 2), ("", 1), ("Toys", 1)]
    assert (report["q2"], report["q5"], report["q6"]) == (-0.76, 1, 1)
    assert "seconds" in caplog.text


def test_audit_allows_duplicate_keys_and_partially_dangling_references(
    saved, tmp_path, either_scale
):
    raw_products = [
        as_raw(product) for product in PRODUCT_ROWS if product["asin"] != "B"
    ]
    raw_products += [
        {"asin": "A", "related": "{}"},
        {"asin": "B", "related": "{'x': None}"},
    ]
    raw_products += [{"related": "{'x': ['Z'], 'y': ['Y', 'A']}"}]
    data_dir = write_tables(
        tmp_path, reviews=REVIEW_ROWS[:4], products_raw=raw_products
    )
    report = saved(
        review_reports.quality_audit, REVIEWS, PRODUCTS_RAW, data_dir=data_dir
    )
    assert (report["q5"], report["q6"]) == (0, 0)


def test_rating_report(saved):
    assert saved(catalog_reports.rating_report, REVIEWS, PRODUCTS) == pytest.approx(
        {
            "count_total": 5,
            "mean_meanRating": 7 / 3,
            "variance_meanRating": 7 / 3,
            "numNulls_meanRating": 2,
            "mean_countRating": 4 / 3,
            "variance_countRating": 1 / 3,
            "numNulls_countRating": 2,
        }
    )


def test_sales_rank_report(saved):
    assert saved(catalog_reports.sales_rank_report, PRODUCTS) == pytest.approx(
        {
            "count_total": 6,
            "mean_bestSalesRank": 6,
            "variance_bestSalesRank": 20 / 3,
            "numNulls_category": 3,
            "countDistinct_category": 2,
            "numNulls_bestSalesCategory": 2,
            "countDistinct_bestSalesCategory": 2,
        }
    )


def test_neighbor_report(saved):
    report = saved(catalog_reports.neighbor_report, PRODUCTS)
    statistics = ("mean", "variance", "numNulls")
    assert [report[f"{name}_meanPriceAlsoViewed"] for name in statistics] == [
        40,
        None,
        4,
    ]
    count_stats = [report[f"{name}_countAlsoViewed"] for name in statistics]
    assert count_stats == pytest.approx([7 / 3, 16 / 3, 2])


def test_imputation_report(saved):
    report = saved(catalog_reports.imputation_report, PRODUCTS)
    assert list(report.values()) == pytest.approx([5, 35, 725, 0, 33, 745, 0, 2])
    assert list(report)[-2:] == [
        "numNulls_medianImputedPrice",
        "numUnknowns_unknownImputedTitle",
    ]


def test_reports_from_csv_exports_match_reference_sql(spark, shop, tmp_path):
    for table in (REVIEWS, PRODUCTS_RAW):
        with open(tmp_path / table.name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(
                EXPORT_NAMES.get(name, name) for name in reversed(table.columns)
            )
            writer.writerows(reversed(row.values()) for row in read_rows(shop, table))
    reviews_path = f"{tmp_path}/reviews"
    products_path = f"{tmp_path}/products_raw"
    output = f"{tmp_path}/out"
    profile_df = review_reports.reviewer_report(spark, reviews_path, output)
    assert_matches_sql(profile_df, shop, reports_sql.REVIEWER_REPORT)
    audit_df = review_reports.quality_audit(spark, reviews_path, products_path, output)
    assert_matches_sql(audit_df, shop, reports_sql.QUALITY_AUDIT)


def test_interrupted_run_resumes_only_missing_reports(
    spark, awkward_shop, small_shop, tmp_path
):
    paths = get_input_paths(awkward_shop)
    with stopping_before_commit("neighbor_report"), pytest.raises(Stopped):
        run_all_reports(spark, *paths, str(tmp_path))
    assert len(list(tmp_path.glob("*/commit-*/report.json"))) == 8

    summary_df = run_all_reports(spark, *paths, str(tmp_path))
    assert_matches_sql(summary_df, awkward_shop, reports_sql.RUN_ALL_REPORTS)
    assert len(list(tmp_path.glob("*/commit-*/report.json"))) == 9
    with pytest.raises(InputError, match="other inputs"):
        run_all_reports(spark, *get_input_paths(small_shop), str(tmp_path))


@pytest.mark.parametrize("ids", [["A", "A"], ["A", None]])
def test_duplicate_or_null_product_key_fails_before_writing_reports(
    spark, tmp_path, ids
):
    data_dir = write_tables(tmp_path, products=[{"asin": asin} for asin in ids])
    with pytest.raises(InputError, match="products.asin must be unique and never null"):
        run_all_reports(spark, *get_input_paths(data_dir), f"{tmp_path}/out")
    assert not Path(tmp_path, "out").exists()


def test_cli_runs_job(spark, small_shop, tmp_path, capsys, caplog):
    products_path = table_path(small_shop, PRODUCTS)
    options = ["--products", products_path, "--output", str(tmp_path), "--asin", "E"]
    assert cli.main(["catalog-overview", *options]) == 0
    assert load_report(spark, str(tmp_path)) == {"count_total": 5, "mean_price": 35}
    preview = Store(spark, str(tmp_path)).read_json("preview.json")
    assert (preview["ids"], preview["chosen"][0]["title"]) == (list("ABCDE"), "Rice")
    assert "mean_price" in capsys.readouterr().out and "Red  Piano" in caplog.text


def test_cli_saves_query_result(spark, small_shop, tmp_path):
    options = [
        "--data-dir",
        small_shop,
        "--rows",
        "2",
        "--asin",
        "E",
        "--save-to",
        str(tmp_path),
    ]
    assert cli.main(["query", "catalog-preview", *options]) == 0
    saved_df = Store(spark, str(tmp_path)).read(
        "catalog_preview", "section string, asin string"
    )
    assert sorted(saved_df.collect()) == [
        ("first", "A"),
        ("first", "B"),
        ("lookup", "E"),
    ]


def test_cli_reports_invalid_input(spark, small_shop, tmp_path, caplog):
    reviews_path = table_path(small_shop, REVIEWS)
    assert (
        cli.main(
            ["neighbor-report", "--products", reviews_path, "--output", str(tmp_path)]
        )
        == 1
    )
    assert "price is missing" in caplog.text


def test_cli_parses_options_using_job_parameter_types():
    command = "model-selection-report --train a --test b --output c --depths 3 4"
    options = cli.build_parser().parse_args(command.split())
    assert (options.depths, options.seed) == ([3, 4], 102)
