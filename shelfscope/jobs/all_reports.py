"""Run all nine catalogue and model reports as one resumable job."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas
from shelfscope.jobs import catalog_reports, model_reports
from shelfscope.operators.integrity import require_primary_key
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.operators.trees import EXAMPLE_COLUMNS
from shelfscope.sources.reports import load_report
from shelfscope.sources.store import Store
from shelfscope.sources.tables import ensure_parquet, is_parquet, open_input

_INPUTS_FILE = "paths.json"

_log = logging.getLogger(__name__)


def run_all_reports(
    spark: SparkSession,
    reviews: str,
    products: str,
    titles: str,
    train: str,
    test: str,
    output: str,
    concurrency: int = 4,
) -> DataFrame:
    """Validate the five inputs, then save each report to its own output subdirectory.

    Rerunning with the same inputs skips reports that are already committed. Reports run
    concurrently because model training leaves most of a cluster idle.
    """
    input_paths = [reviews, products, titles, train, test]
    reviews, products, titles, train, test = _stage_inputs(spark, input_paths)
    _ensure_same_inputs(spark, output, input_paths)
    report_inputs = {
        catalog_reports.catalog_overview: [products],
        catalog_reports.rating_report: [reviews, products],
        catalog_reports.sales_rank_report: [products],
        catalog_reports.neighbor_report: [products],
        catalog_reports.imputation_report: [products],
        model_reports.title_embedding_report: [titles],
        model_reports.category_encoding_report: [titles],
        model_reports.rating_model_report: [train, test],
        model_reports.model_selection_report: [train, test],
    }
    report_dirs = {report: f"{output}/{report.__name__}" for report in report_inputs}

    with ThreadPoolExecutor(concurrency) as pool:
        futures = []
        # Submit in reverse order so the slowest reports, listed last, start first.
        for report, report_dir in reversed(report_dirs.items()):
            if Store(spark, report_dir).commits():
                _log.info("%s is already finished.", report.__name__)
            else:
                run_report = partial(report, spark, *report_inputs[report], report_dir)
                futures.append(
                    pool.submit(inheritable_thread_target(spark)(run_report))
                )
    for future in futures:
        future.result()

    rows = []
    for position, (report, report_dir) in enumerate(report_dirs.items()):
        metrics = load_report(spark, report_dir)
        rows.append(
            (
                position,
                report.__name__,
                metrics.get("count_total", metrics.get("test_rows")),
            )
        )
    return create_local_dataframe(
        spark, rows, "position int, report string, rows_covered long"
    )


def _stage_inputs(spark: SparkSession, paths: list[str]) -> list[str]:
    """Validate and stage the five inputs as Parquet so reports do not have to reparse CSV."""
    tables = [
        schemas.REVIEWS.select(["asin", "overall"]),
        schemas.PRODUCTS,
        schemas.PRODUCT_PROCESSED,
        schemas.TRAIN_EXAMPLES.select(
            EXAMPLE_COLUMNS if is_parquet(spark, paths[3]) else None
        ),
        schemas.TEST_EXAMPLES.select(EXAMPLE_COLUMNS),
    ]
    staged_paths = [
        ensure_parquet(spark, path, table)
        for path, table in zip(paths, tables, strict=True)
    ]
    for path, table in zip(staged_paths, tables, strict=True):
        if table in (schemas.PRODUCTS, schemas.PRODUCT_PROCESSED):
            require_primary_key(open_input(spark, path, table), "asin", table.name)
    return staged_paths


def _ensure_same_inputs(spark: SparkSession, output: str, paths: list[str]) -> None:
    """Record the input paths on the first run, and raise if a later run uses different ones."""
    store = Store(spark, f"{output}/inputs")
    if not store.commits():
        with store.commit() as txn:
            txn.write_json(_INPUTS_FILE, paths)
    elif (previous_paths := store.read_json(_INPUTS_FILE)) != paths:
        raise schemas.InputError(
            f"{output} holds reports on other inputs: {previous_paths}."
        )
