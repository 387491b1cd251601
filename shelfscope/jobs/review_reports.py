"""Reports on the raw reviews and product catalogue.

For CSV input, each commit also includes record counts and a quarantine table of invalid records.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from shelfscope.operators.audit import audit
from shelfscope.operators.cleaning import missing_to_null
from shelfscope.operators.ratings import product_ratings
from shelfscope.operators.reshape import create_local_dataframe, union_with_label
from shelfscope.operators.reviewers import METRICS, PROFILE_INPUTS, reviewer_profiles
from shelfscope.operators.statistics import (
    DESCRIPTION,
    describe,
    describe_columns,
    round_double_columns,
)
from shelfscope.schemas import (
    EXPORT_NAMES,
    PRODUCT_CSV,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
    Table,
)
from shelfscope.sources.csv_files import ValidatedCsv, validate_csv, read_csv
from shelfscope.sources.delivery_store import QUARANTINE
from shelfscope.sources.reports import REPORT_FILE, materialize_report, save_report
from shelfscope.sources.store import Store
from shelfscope.sources.tables import is_parquet, open_input, open_records

RECORD_COUNTS = "records.json"
_ANSWERS = "answers"
# JSON report keys for the DESCRIPTION statistics.
_DESCRIPTION_KEYS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")

_log = logging.getLogger(__name__)


def reviewer_report(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Save summary statistics for reviewer activity, ratings, first review year and votes."""
    reviews_df, validations = _open(spark, reviews, REVIEWS.select(PROFILE_INPUTS))
    report = _describe_reviewers(reviews_df)
    return save_report(
        report, output, _build_reviewer_document, _build_validation_outputs(validations)
    )


def product_review_count_report(
    spark: SparkSession, reviews: str, output: str
) -> DataFrame:
    """Save summary statistics for the number of ratings per reviewed product."""
    reviews_df, validations = _open(spark, reviews, REVIEWS.select(["asin", "overall"]))
    stats = describe(product_ratings(missing_to_null(reviews_df)), "count_rating")
    report = stats.select(*DESCRIPTION)
    return save_report(
        report,
        output,
        lambda rows: _format_summary_stats(rows[0]),
        _build_validation_outputs(validations),
    )


def quality_audit(
    spark: SparkSession, reviews: str, products: str, output: str
) -> DataFrame:
    """Audit reviews and raw products: missing values, prices, categories, dangling references."""
    start_time = time.monotonic()
    reviews_df, review_validations = _open(spark, reviews, REVIEWS)
    products_df, product_validations = _open(spark, products, PRODUCTS_RAW)
    store = Store(spark, output)
    with store.commit() as txn:
        audit_df = txn.write_and_read(_ANSWERS, audit(reviews_df, products_df))
        elapsed_seconds = time.monotonic() - start_time
        _log.info("The audit took %.2f seconds.", elapsed_seconds)
        txn.write_all(
            {
                REPORT_FILE: _build_audit_document(audit_df),
                "run.json": {"seconds": elapsed_seconds},
            }
        )
        txn.write_all(
            _build_validation_outputs(review_validations | product_validations)
        )
    return store.read_latest(_ANSWERS, audit_df.schema)


def delivery_reports(
    spark: SparkSession, review_records: str, product_records: str, output: str
) -> DataFrame:
    """Save the reviewer report, audit and validation results for the review and product CSVs.

    Returns both reports and the record counts in long format, one row per section and item.
    """
    reviews = validate_csv(open_records(spark, review_records), REVIEWS)
    products = validate_csv(open_records(spark, product_records), PRODUCTS_RAW)
    validations = {REVIEW_CSV.name: reviews, PRODUCT_CSV.name: products}
    reviewer_stats = materialize_report(_describe_reviewers(reviews.rows))
    store = Store(spark, output)
    with store.commit() as txn:
        audit_df = txn.write_and_read(_ANSWERS, audit(reviews.rows, products.rows))
        txn.write_json(
            "reviewer_report.json", _build_reviewer_document(reviewer_stats.collect())
        )
        txn.write_json("quality_audit.json", _build_audit_document(audit_df))
        txn.write_all(_build_validation_outputs(validations))

    counts = [
        (name, *entry)
        for name, csv in validations.items()
        for entry in csv.counts.items()
    ]
    return (
        create_local_dataframe(spark, counts, "section string, item string, value long")
        .union(reviewer_stats.unpivot("metric", None, "item", "value"))
        .union(store.read_latest(_ANSWERS, audit_df.schema))
    )


def _open(
    spark: SparkSession, path: str, table: Table
) -> tuple[DataFrame, dict[str, ValidatedCsv]]:
    """Return an input's rows and, for CSV, its validation result keyed by table name."""
    if is_parquet(spark, path):
        return open_input(spark, path, table), {}
    validated = read_csv(spark, path, table)
    return validated.rows, {table.name: validated}


def _build_validation_outputs(validations: dict[str, ValidatedCsv]) -> dict[str, Any]:
    if not validations:
        return {}
    return {
        RECORD_COUNTS: {name: csv.counts for name, csv in validations.items()},
        QUARANTINE: union_with_label(
            "source", {name: csv.rejected for name, csv in validations.items()}
        ),
    }


def _describe_reviewers(reviews: DataFrame) -> DataFrame:
    profiles = reviewer_profiles(missing_to_null(reviews, ["reviewer_id", "asin"]))
    stats = describe_columns(profiles, METRICS, "metric")
    return round_double_columns(stats.select("metric", *DESCRIPTION))


def _format_summary_stats(row: Row) -> dict[str, Any]:
    return {
        key: row[name] for key, name in zip(_DESCRIPTION_KEYS, DESCRIPTION, strict=True)
    }


def _build_reviewer_document(rows: list[Row]) -> dict[str, Any]:
    return {row.metric: _format_summary_stats(row) for row in rows}


def _build_audit_document(audit_df: DataFrame) -> dict[str, Any]:
    """Build the JSON audit report.

    Question 4 has one row per category, so it stays a DataFrame. The other results are small
    enough to collect to the driver.
    """
    is_category_count = col("question") == "q4"
    results = defaultdict(dict)
    for question, item, value in audit_df.filter(~is_category_count).collect():
        results[question][item] = value
    category_counts = audit_df.filter(is_category_count).select(
        "item", col("value").cast("long")
    )
    return {
        "q1": {
            table: {
                EXPORT_NAMES.get(name, name): v
                for name, v in results[f"q1_{table}"].items()
            }
            for table in ("products", "reviews")
        },
        "q2": results["q2"][""],
        "q3": results["q3"],
        "q4": category_counts.orderBy(desc("value"), "item"),
        "q5": int(results["q5"][""]),
        "q6": int(results["q6"][""]),
    }
