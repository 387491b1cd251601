"""Tests that streams match batch results for any arrival order, batch boundaries and restarts."""

import os
import random
import time
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfscope import schemas
from shelfscope.plans import loading_sql, streams_sql
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEW_CSV, REVIEWS
from shelfscope.sources import keyed_table
from shelfscope.sources.delivery_store import DeliveryStore
from shelfscope.sources.filesystem import FileSystem
from shelfscope.sources.store import Store, save_table
from shelfscope.sources.tables import load, table_path
from shelfscope.streaming import reviews
from shelfscope.streaming.runner import Pace
from tests import awkward
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    stopping_before_commit,
    write_table,
)


def stopping_after_commit():
    """Inject a failure after a batch is committed but before Spark checkpoints it as complete."""
    original_rename = FileSystem.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise Stopped

    return mock.patch.object(FileSystem, "rename", rename_then_fail)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Stream randomly ordered rows as four files, injecting failures before and after a commit."""
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_COMMITS", 1)

    def run(start_query, table, rows):
        rows = random.Random(7).sample(rows, len(rows))
        source = tmp_path / "source"
        output = f"{tmp_path}/out"

        def write_part(part):
            write_table(source / f"{part}.parquet", table, rows[part::4])

        def process_available_files():
            start_query(
                str(source), output=output, pace=Pace(files_per_batch=1)
            ).awaitTermination()

        write_part(0)
        process_available_files()
        write_part(1)
        for inject_failure in (stopping_before_commit, stopping_after_commit):
            with inject_failure(), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                process_available_files()
        write_part(2)
        write_part(3)
        process_available_files()
        assert Store(spark, output).commits() == [0, 1, 2, 3]
        return output

    return run


def test_handles_records_arriving_before_their_header(
    spark, awkward_shop, run_with_stops
):
    start_query = partial(reviews.stream_review_records, spark)
    with mock.patch.object(
        Store, "read", autospec=True, side_effect=Store.read
    ) as read_spy:
        output = run_with_stops(start_query, REVIEW_CSV, awkward.REVIEW_CSV)
    assert "quarantine" not in {call.args[1] for call in read_spy.call_args_list}
    store = DeliveryStore(spark, output, REVIEWS)
    assert store.read("pending", "file_name string").distinct().count() > 1
    pending_df = store.pending().withColumn("reason", lit("no_header"))
    files_with_header = {
        row["file_name"] for row in awkward.REVIEW_CSV if row["record_no"] == 0
    }
    assert not files_with_header & {row.file_name for row in pending_df.collect()}
    assert files_with_header >= {row.file_name for row in store.quarantine().collect()}

    assert_matches_sql(store.rows(), awkward_shop, loading_sql.INGEST_REVIEW_CSV)
    rejected_df = store.quarantine().unionByName(pending_df)
    assert_matches_sql(rejected_df, awkward_shop, loading_sql.REJECTED_REVIEW_RECORDS)
    file_counts_df = reviews.read_file_counts(spark, output)
    assert_matches_sql(
        file_counts_df, awkward_shop, streams_sql.STREAM_REVIEW_CSV_INGEST
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    source = tmp_path / "inbox"
    output = f"{tmp_path}/out"
    source.mkdir()
    # The invalid number is synthetic.
    files = {
        "empty": "",
        "a [1]": 'overall,summary\n5,"two\nlines"\nbad,x\n',
        "b": "asin\nA\n",
    }
    for name, text in files.items():
        (source / name).write_text(text)
        reviews.stream_review_files(spark, str(source), output).awaitTermination()
    file_counts = sorted(reviews.read_file_counts(spark, output).collect())
    assert [row[1:] for row in file_counts] == [(1, 1, 1), (1, 0, 0)]


def test_profiles_stream_matches_batch(spark, awkward_shop, run_with_stops):
    output = run_with_stops(
        partial(reviews.stream_profiles, spark), REVIEWS, awkward.REVIEWS
    )
    assert Store(spark, output).commits("profiles") == [0, 2]
    profiles_df = reviews.read_profiles(spark, output)
    assert_matches_sql(profiles_df, awkward_shop, streams_sql.STREAM_REVIEWER_PROFILE)


def test_ratings_stream_matches_batch(spark, awkward_shop, run_with_stops):
    start_query = partial(
        reviews.stream_ratings, spark, products=table_path(awkward_shop, PRODUCTS)
    )
    output = run_with_stops(start_query, REVIEWS, awkward.REVIEWS)
    ratings_df = reviews.read_ratings(
        spark, output, load(spark, awkward_shop, PRODUCTS)
    )
    assert_matches_sql(ratings_df, awkward_shop, streams_sql.STREAM_RATING_FEATURES)


def test_missing_products_stream_matches_batch(spark, awkward_shop, run_with_stops):
    products_path = table_path(awkward_shop, PRODUCTS_RAW)
    start_query = partial(
        reviews.stream_missing_products, spark, products=products_path
    )
    output = run_with_stops(start_query, REVIEWS, awkward.REVIEWS)
    missing_products_df = reviews.read_missing_products(spark, output)
    assert_matches_sql(
        missing_products_df, awkward_shop, streams_sql.STREAM_DANGLING_REVIEWS
    )
    quarantine_df = Store(spark, output).read(
        "quarantine", "asin string, review_text string"
    )
    sql = "SELECT asin, review_text FROM reviews ANTI JOIN products_raw USING (asin)"
    assert_matches_sql(quarantine_df, awkward_shop, sql)


def test_missing_values_stream_matches_batch(spark, awkward_shop, run_with_stops):
    output = run_with_stops(
        partial(reviews.stream_missing_values, spark), REVIEWS, awkward.REVIEWS
    )
    report_df = reviews.read_missing_values(spark, output)
    assert_matches_sql(report_df, awkward_shop, streams_sql.STREAM_REVIEW_AUDIT)


def test_stream_fails_on_commits_from_another_job(spark, tmp_path):
    source = tmp_path / "source"
    output = f"{tmp_path}/out"
    write_table(source / "0.parquet", REVIEWS, [{}])
    reviews.stream_missing_values(spark, str(source), output).awaitTermination()
    for folder in (output, f"{tmp_path}/other"):
        save_table(spark.range(1), folder, "numbers")

    write_table(source / "1.parquet", REVIEWS, [{}])
    with pytest.raises(StreamingQueryException, match="FileExistsError"):
        reviews.stream_missing_values(spark, str(source), output).awaitTermination()
    with pytest.raises(schemas.InputError, match="did not write"):
        reviews.stream_missing_values(spark, str(source), f"{tmp_path}/other")


def test_running_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    source = tmp_path / "source"
    output = f"{tmp_path}/out"
    source.mkdir()
    query = reviews.stream_profiles(
        spark, str(source), output, Pace(interval="100 milliseconds")
    )
    try:
        for part, timestamp in enumerate([time.time(), 0.0]):
            review = {"reviewer_id": "u1", "unix_review_time": timestamp}
            write_table(tmp_path / "next", REVIEWS, [review])
            os.utime(tmp_path / "next", (timestamp, timestamp))
            (tmp_path / "next").rename(source / f"{part}.parquet")
            query.processAllAvailable()
        assert reviews.read_profiles(spark, output).collect() == [
            ("u1", 0, None, 1970, 0, 0)
        ]
    finally:
        query.stop()
