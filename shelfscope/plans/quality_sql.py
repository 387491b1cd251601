"""DuckDB SQL for the missing value, referential integrity and duplicate key checks."""

from shelfscope.plans.shared_sql import (
    CORRELATION,
    EDGES,
    cleaned_table,
    summary_statistics,
    finite,
    null_if_missing,
    rounded,
    with_decoded,
)
from shelfscope.schemas import PRODUCTS, PRODUCTS_RAW, REVIEWS

_CATEGORISED_LISTINGS = f"""(
    SELECT *, categories_value[1][1] AS category FROM {with_decoded(cleaned_table(PRODUCTS_RAW))}
    WHERE category IS NOT NULL)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent,
        count(DISTINCT cell) AS distinct_count
    FROM (SELECT {null_if_missing(table, name)} AS cell FROM {table.name})"""
    for table in (REVIEWS, PRODUCTS_RAW)
    for name in table.columns
)

MISSING_PERCENT = f"""
SELECT table_name, column_name, {rounded("missing_percent")} AS missing_percent
FROM ({COLUMN_PROFILE})"""

MISSING_PERCENT_BY_CATEGORY = f"WITH listings AS {_CATEGORISED_LISTINGS}" + " UNION ALL ".join(
    f"""
    SELECT category, '{name}' AS column_name, count(*) AS product_rows,
        count(*) - count({name}) AS missing_count,
        100 * missing_count / product_rows AS missing_percent
    FROM listings GROUP BY category""" for name in PRODUCTS_RAW.columns
)

NUMERIC_COLUMN_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, total - n AS num_nulls, n, mean,
        std * std AS variance, std, minimum, p25, p50, p75, maximum
    FROM (SELECT count(*) AS total, {summary_statistics(finite(name))} FROM {table.name})"""
    for table in (REVIEWS, PRODUCTS)
    for name in table.numeric_columns
)

PRICE_SUMMARY = f"""
SELECT {rounded("mean")} AS mean, {rounded("std")} AS std, {rounded("minimum")} AS minimum,
    {rounded("p50")} AS median, {rounded("maximum")} AS maximum
FROM (SELECT {summary_statistics(finite("price"))} FROM products_raw)"""

PEARSON_CORR = f"""
SELECT count(*) AS pairs, {CORRELATION} AS correlation
FROM {cleaned_table(REVIEWS)} JOIN {cleaned_table(PRODUCTS_RAW)} USING (asin)
WHERE overall IS NOT NULL AND price IS NOT NULL"""

CATEGORY_COUNTS = f"""
SELECT category, count(asin) AS products FROM {_CATEGORISED_LISTINGS}
GROUP BY category ORDER BY products DESC, category"""

DANGLING_REVIEWS = f"""
SELECT reviewer_id, asin, summary, {finite("overall")} AS overall,
    {finite("unix_review_time")} AS unix_review_time
FROM reviews ANTI JOIN products_raw USING (asin)"""

DANGLING_RELATED_REFS = f"""
SELECT near.asin, count(dst) AS listed_ids, count(dst) - count(far.asin) AS dangling_ids,
    count(far.asin) = 0 AS none_found
FROM products near LEFT JOIN {EDGES} ON src = near.asin LEFT JOIN products far ON far.asin = dst
WHERE cardinality(near.related) > 0 GROUP BY near.asin HAVING none_found OR dangling_ids > 0"""

REVIEW_CATALOG_KEY_ALIGNMENT = """
SELECT asin, coalesce(reviewed, 0) AS review_rows, coalesce(listed, 0) AS product_rows,
    CASE WHEN listed IS NULL THEN 'reviews_only' WHEN reviewed IS NULL THEN 'catalog_only'
        ELSE 'both' END AS presence
FROM (SELECT asin, count(*) AS reviewed FROM reviews GROUP BY asin)
FULL JOIN (SELECT asin, count(*) AS listed FROM products_raw GROUP BY asin) USING (asin)
WHERE asin IS NOT NULL"""

KEY_DIFFERENCE = f"""
SELECT * FROM (
    SELECT 'catalog' AS absent_from, asin
    FROM (SELECT asin FROM reviews EXCEPT SELECT asin FROM products)
    UNION ALL
    SELECT 'related', asin FROM (SELECT asin FROM reviews EXCEPT SELECT dst FROM {EDGES}))
WHERE asin IS NOT NULL"""

DUPLICATE_PRODUCT_KEYS = f"""
SELECT asin, product_rows, versions, coalesce(reviewed, 0) AS review_rows,
    review_rows * (product_rows - 1) AS surplus_join_rows
FROM (SELECT asin, count(*) AS product_rows FROM products_raw GROUP BY asin)
JOIN (SELECT asin, count(*) AS versions
    FROM (SELECT DISTINCT * REPLACE ({finite("price")} AS price) FROM products_raw) GROUP BY asin
) USING (asin)
LEFT JOIN (SELECT asin, count(*) AS reviewed FROM reviews GROUP BY asin) USING (asin)
WHERE product_rows > 1"""
