"""DuckDB SQL for the ingestion, decoding and upsert queries."""

from shelfscope.plans.shared_sql import (
    validated_records,
    cleaned_table,
    finite,
    null_if_missing_token,
    profiles,
    with_decoded,
)
from shelfscope.schemas import (
    NESTED_COLUMNS,
    PRODUCT_CSV,
    PRODUCTS_RAW,
    REVIEW_CSV,
    REVIEWS,
)

_REVIEW_RECORDS = validated_records(REVIEW_CSV, REVIEWS)
_PRODUCT_RECORDS = validated_records(PRODUCT_CSV, PRODUCTS_RAW)
_DECODE_FAILED = {
    c: f"({null_if_missing_token(c)} IS NOT NULL AND {c}_value IS NULL)"
    for c in NESTED_COLUMNS
}

INGEST_REVIEW_CSV = f"""
SELECT * EXCLUDE (record_text, reason) FROM {_REVIEW_RECORDS} WHERE reason IS NULL"""

INGEST_PRODUCT_CSV = f"""
SELECT * EXCLUDE (record_text, reason) FROM {_PRODUCT_RECORDS} WHERE reason IS NULL"""

SCAN_REVIEW_CSV_COLUMNS = f"""
SELECT reviewer_id, asin, helpful, overall, unix_review_time FROM ({INGEST_REVIEW_CSV})"""

REJECTED_REVIEW_RECORDS = f"""
SELECT file_name, record_no, reason, record_text FROM {_REVIEW_RECORDS} WHERE reason IS NOT NULL"""

CSV_REJECTED_RECORDS = f"""
SELECT 'review_csv' AS source, * FROM ({REJECTED_REVIEW_RECORDS})
UNION ALL
SELECT 'product_csv', file_name, record_no, reason, record_text
FROM {_PRODUCT_RECORDS} WHERE reason IS NOT NULL"""

DECODE_NESTED_COLUMNS = f"""
SELECT asin,
    list_sort([{{'category': e.key, 'rank': e.value}} FOR e IN map_entries(sales_rank_value)])
        AS sales_rank,
    categories_value AS categories,
    list_sort([{{'relation': e.key, 'ids': e.value}} FOR e IN map_entries(related_value)])
        AS related,
    {", ".join(f"{flag} AS {name}_undecodable" for name, flag in _DECODE_FAILED.items())}
FROM {with_decoded("products_raw")}"""

CATALOG_UPSERT = f"""
WITH winners AS (
    SELECT asin, title, brand, price, categories_value, sales_rank_value, related_value
    FROM {with_decoded(f"({INGEST_PRODUCT_CSV})")}
    WHERE asin IS NOT NULL AND NOT ({" OR ".join(_DECODE_FAILED.values())})
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY file_name DESC, record_no DESC) = 1),
merged AS (
    SELECT asin, title, brand, price, categories, sales_rank, related, 'kept' AS action
    FROM products ANTI JOIN winners USING (asin)
    UNION ALL
    SELECT *, CASE WHEN asin IN (SELECT asin FROM products) THEN 'replaced' ELSE 'inserted' END
    FROM winners)
SELECT asin, action, title, brand, {finite("price")} AS price, categories,
    CAST(coalesce(cardinality(sales_rank), 0) AS INTEGER) AS rank_entries,
    CAST(coalesce(list_count(flatten(map_values(related))), 0) AS INTEGER) AS related_ids
FROM merged"""

REVIEWER_PROFILE_REFRESH = f"""
WITH delivered AS ({SCAN_REVIEW_CSV_COLUMNS}),
together AS (FROM reviews UNION ALL BY NAME FROM delivered)
SELECT *, CASE
    WHEN NOT EXISTS (FROM delivered d WHERE d.reviewer_id = p.reviewer_id) THEN 'kept'
    WHEN EXISTS (FROM reviews r WHERE r.reviewer_id = p.reviewer_id) THEN 'updated'
    ELSE 'inserted' END AS action
FROM ({profiles("together")}) p"""

_VALID_NESTED_COLUMNS = [
    f"CASE WHEN {c}_value IS NOT NULL THEN {c} END AS {c}" for c in NESTED_COLUMNS
]
_NULL_COUNT = " + ".join(
    f"CAST({name} IS NULL AS INTEGER)" for name in PRODUCTS_RAW.columns
)

REPAIR_RAW_INPUTS = f"""
WITH listings AS (
    SELECT * REPLACE ({", ".join(_VALID_NESTED_COLUMNS)})
    FROM {with_decoded(cleaned_table(PRODUCTS_RAW))} WHERE asin IS NOT NULL),
kept AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY asin) AS source_rows FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY asin ORDER BY {_NULL_COUNT}, {", ".join(PRODUCTS_RAW.columns)}) = 1),
named AS (
    SELECT asin, id IN (SELECT asin FROM kept) AS works
    FROM (SELECT asin, unnest(flatten(map_values(related_value))) AS id FROM kept))
SELECT asin, source_rows, title, price, categories_value AS categories,
    (SELECT count(*) FROM named n WHERE n.asin = kept.asin AND works) AS related_ids,
    (SELECT count(*) FROM named n WHERE n.asin = kept.asin AND NOT works) AS removed_ids,
    (SELECT count(*) FROM reviews r WHERE r.asin = kept.asin) AS review_rows
FROM kept"""
