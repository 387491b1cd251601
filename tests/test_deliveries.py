"""Tests for CSV ingestion across reruns and interruptions. Malformed records are synthetic."""

from functools import partial

import pytest

from shelfscope.jobs import catalog_tables, ingest
from shelfscope.jobs.catalog_upsert import CATALOG, upsert_catalog
from shelfscope.jobs.profile_refresh import refresh_reviewer_profiles
from shelfscope.operators.deliveries import validate_records
from shelfscope.plans import loading, loading_sql
from shelfscope.schemas import (
    PRODUCT_CSV,
    PRODUCTS,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
    InputError,
)
from shelfscope.sources.delivery_store import QUARANTINE, DeliveryStore
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_input, table_path
from tests import awkward
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    records,
    stopping_before_commit,
    write_table,
)


def test_validation_reports_first_failed_check_per_record(spark):
    cases = {
        "overall,summary": ("header",),
        '1,"cut': ("bad_quoting",),
        '"5","say ""hi"",\n\\"': ("sound", 5.0, 'say "hi",\n\\'),
        'x,12" rule,wide': ("bad_quoting",),
        "x,y,z": ("field_count",),
        "": ("field_count",),
        " 5,y": ("bad_number",),
        '"N/A", NA': ("sound", None, " NA"),
    }
    rows = records("a", *cases) + records("b", '1,"cut', first=99)
    validated_df = validate_records(
        make_dataframe(spark, REVIEW_CSV, rows), REVIEWS, ["overall", "summary"]
    )
    actual = [(r.status, r.overall, r.summary) for r in sorted(validated_df.collect())]
    outcomes = [row if row[0] == "sound" else row[:1] for row in actual]
    assert outcomes == [*cases.values(), ("no_header",)]


def test_scan_accepts_only_schema_columns(spark, awkward_shop):
    assert loading.scan_review_csv_columns(
        spark, awkward_shop, ["summary"]
    ).columns == ["summary"]
    with pytest.raises(InputError, match="no column.*extra"):
        loading.scan_review_csv_columns(spark, awkward_shop, ["asin", "extra"])


def test_ingests_each_file_exactly_once(spark, awkward_shop, tmp_path):
    run = partial(ingest.ingest_reviews, spark, output=f"{tmp_path}/out")
    first_file_rows = [row for row in awkward.REVIEW_CSV if row["file_name"] == "a.csv"]
    all_files_path = table_path(awkward_shop, REVIEW_CSV)
    run(write_table(tmp_path / "first", REVIEW_CSV, first_file_rows))
    with stopping_before_commit(), pytest.raises(Stopped):
        run(all_files_path)
    run(all_files_path)
    assert_matches_sql(run(all_files_path), awkward_shop, loading_sql.INGEST_REVIEW_CSV)

    quarantine_df = DeliveryStore(spark, f"{tmp_path}/out", REVIEWS).quarantine()
    assert_matches_sql(quarantine_df, awkward_shop, loading_sql.REJECTED_REVIEW_RECORDS)


def test_profile_refresh_is_idempotent_and_does_not_reread_reviews(
    spark, awkward_shop, tmp_path
):
    run = partial(refresh_reviewer_profiles, spark, output=f"{tmp_path}/out")
    later_file_rows = [row for row in awkward.REVIEW_CSV if row["file_name"] == "b.csv"]
    all_files_path = table_path(awkward_shop, REVIEW_CSV)
    run(
        table_path(awkward_shop, REVIEWS),
        write_table(tmp_path / "later", REVIEW_CSV, later_file_rows),
    )
    with stopping_before_commit(), pytest.raises(Stopped):
        run("no longer there", all_files_path)
    run("no longer there", all_files_path)
    profiles_df = run("no longer there", all_files_path)
    assert_matches_sql(profiles_df, awkward_shop, loading_sql.REVIEWER_PROFILE_REFRESH)


def test_upsert_keeps_latest_record_when_files_arrive_out_of_order(
    spark, awkward_shop, tmp_path
):
    store = Store(spark, f"{tmp_path}/out")
    run = partial(
        upsert_catalog, spark, table_path(awkward_shop, PRODUCTS), output=store.folder
    )
    first_file_rows = [
        row for row in awkward.PRODUCT_CSV if row["file_name"] == "1.csv"
    ]
    older_path = write_table(tmp_path / "older", PRODUCT_CSV, first_file_rows)
    newer_path = write_table(
        tmp_path / "newer", PRODUCT_CSV, awkward.PRODUCT_CSV[len(first_file_rows) :]
    )
    committed_rows = run(newer_path).drop("action").collect()
    with stopping_before_commit(), pytest.raises(Stopped):
        run(older_path)
    assert_same_rows(
        open_input(spark, store.path(CATALOG), PRODUCTS).collect(), committed_rows
    )

    merged_rows = run(older_path).collect()
    assert_same_rows(run(older_path).collect(), merged_rows)
    assert {
        row.asin: (row.title, row.action) for row in merged_rows if row.action != "kept"
    } == {
        "A": ("version 10", "replaced"),
        "B": ("only", "replaced"),
        "D": ("later file", "replaced"),
        "N": ("new", "inserted"),
    }
    reasons = [
        reason for (reason,) in store.read(QUARANTINE, "reason string").collect()
    ]
    assert sorted(reasons) == [
        "bad_number",
        "categories_undecodable",
        "missing_asin",
        "missing_asin",
        "no_header",
        "related_undecodable",
        "sales_rank_undecodable",
    ]


def test_duplicate_catalog_key_fails_without_committing(spark, empty_shop, tmp_path):
    products_path = write_table(tmp_path / "products", PRODUCTS, [{"asin": "A"}] * 2)
    output = f"{tmp_path}/out"
    with pytest.raises(InputError, match="'A' \\(2 rows\\)"):
        upsert_catalog(
            spark, products_path, table_path(empty_shop, PRODUCT_CSV), output
        )
    with pytest.raises(InputError, match="must be unique"):
        catalog_tables.build_feature_table(
            spark, table_path(empty_shop, REVIEWS), products_path, output
        )
    assert Store(spark, output).commits() == []


def test_undecodable_text_is_preserved_and_not_executed(spark, tmp_path):
    code = f"open('{tmp_path}/ran', 'w')"
    raw_product = {"categories": code, "sales_rank": "{'a': 1}"}
    raw_path = write_table(tmp_path / "raw", PRODUCTS_RAW, [raw_product])
    (row,) = catalog_tables.decode_products(
        spark, raw_path, f"{tmp_path}/out"
    ).collect()
    assert (row.categories, row.categories_undecodable, row.categories_text) == (
        None,
        True,
        code,
    )
    assert row.sales_rank == {"a": 1}
    assert (row.sales_rank_undecodable, row.sales_rank_text) == (False, None)
    decoded_path = Store(spark, f"{tmp_path}/out").path("products")
    assert open_input(spark, decoded_path, PRODUCTS).count() == 1
    assert not (tmp_path / "ran").exists()


def test_export_column_names_are_mapped_only_when_enabled(spark, tmp_path):
    (tmp_path / "r.csv").write_text(
        "reviewerID,reviewer_id,unixReviewTime,asin\nu1,u2,5,A\n"
    )

    def ingest_rows(export_names):
        output = f"{tmp_path}/{export_names}"
        reviews_df = ingest.ingest_reviews(
            spark, f"{tmp_path}/r.csv", output, export_names
        )
        return reviews_df.select("reviewer_id", "unix_review_time", "asin").collect()

    assert ingest_rows(export_names=False) == [("u2", None, "A")]
    assert ingest_rows(export_names=True) == [("u1", 5.0, "A")]
