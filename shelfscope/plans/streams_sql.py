"""DuckDB SQL for the expected streaming results once all input is processed."""

from shelfscope.plans.catalog_sql import RATING_FEATURES
from shelfscope.plans.quality_sql import COLUMN_PROFILE, DANGLING_REVIEWS
from shelfscope.plans.reviews_sql import REVIEWER_PROFILE
from shelfscope.plans.shared_sql import validated_records
from shelfscope.schemas import REVIEW_CSV, REVIEWS

STREAM_REVIEW_CSV_INGEST = f"""
SELECT file_name, count(record_no) - count(reason) AS loaded, count(reason) AS rejected,
    count(overall) FILTER (reason IS NULL) AS rated
FROM (SELECT DISTINCT file_name FROM review_csv)
LEFT JOIN {validated_records(REVIEW_CSV, REVIEWS)} USING (file_name) GROUP BY file_name"""

STREAM_REVIEWER_PROFILE = REVIEWER_PROFILE

STREAM_RATING_FEATURES = RATING_FEATURES

STREAM_DANGLING_REVIEWS = f"""
SELECT asin, count(*) AS review_rows, min(unix_review_time) AS first_time,
    max(unix_review_time) AS last_time
FROM ({DANGLING_REVIEWS}) WHERE asin IS NOT NULL GROUP BY asin"""

STREAM_REVIEW_AUDIT = f"""
SELECT column_name, row_count, missing_count, missing_percent
FROM ({COLUMN_PROFILE}) WHERE table_name = 'reviews' AND row_count > 0"""
