"""DuckDB SQL for the catalogue and product feature queries."""

from shelfscope.plans.catalog import FEATURED_ASIN
from shelfscope.plans.graph_sql import NEIGHBOR_FEATURES
from shelfscope.plans.shared_sql import TOP_CATEGORY, finite

_PRODUCTS = f"""(
    SELECT * REPLACE ({finite("price")} AS price), {TOP_CATEGORY} AS category FROM products)"""

CATALOG_PREVIEW = f"""
(SELECT 'first' AS section, asin, title, brand, price FROM {_PRODUCTS} ORDER BY asin LIMIT 5)
UNION ALL
SELECT 'lookup', asin, title, brand, price FROM {_PRODUCTS} WHERE asin = '{FEATURED_ASIN}'"""

BUILD_PRODUCT_PROCESSED = f"""
SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title, category
FROM {_PRODUCTS} WHERE category IS NOT NULL"""

CATEGORY_PATH_COUNTS = """
SELECT names[:depth] AS path, CAST(depth AS INTEGER) AS depth, count(DISTINCT asin) AS product_count
FROM (SELECT asin, names, generate_subscripts(names, 1) AS depth
    FROM (SELECT asin, unnest(categories) AS names FROM products))
WHERE len([name FOR name IN names[:depth] IF name <> '']) = depth
GROUP BY ALL"""

PRICE_SUMMARY_BY_CATEGORY = f"""
SELECT category, count(*) AS product_rows, count(price) AS priced, avg(price) AS mean,
    stddev_samp(price) AS std, min(price) AS minimum, median(price) AS median, max(price) AS maximum
FROM {_PRODUCTS} WHERE category IS NOT NULL GROUP BY category"""

RATING_FEATURES = f"""
SELECT asin, nullif(avg({finite("overall")}), 0) AS mean_rating,
    nullif(count({finite("overall")}), 0) AS count_rating
FROM products LEFT JOIN reviews USING (asin) GROUP BY asin"""

SALES_RANK_FEATURES = f"""
SELECT asin, category, entry.key AS best_sales_category, entry.value AS best_sales_rank
FROM {_PRODUCTS}
LEFT JOIN (SELECT asin, unnest(map_entries(sales_rank)) AS entry FROM products) USING (asin)"""

IMPUTED_PRODUCTS = f"""
SELECT asin, price, coalesce(price, avg(price) OVER ()) AS mean_imputed_price,
    coalesce(price, median(price) OVER ()) AS median_imputed_price, title,
    coalesce(nullif(title, ''), 'unknown') AS unknown_imputed_title
FROM {_PRODUCTS}"""

IMPUTE_PRICE_BY_CATEGORY = f"""
SELECT asin, category, coalesce(price, in_category, in_catalog) AS imputed_price,
    CASE WHEN price IS NOT NULL THEN 'own' WHEN in_category IS NOT NULL THEN 'category'
        WHEN in_catalog IS NOT NULL THEN 'catalog' ELSE 'none' END AS price_source
FROM (SELECT asin, category, price, median(price) OVER () AS in_catalog,
        CASE WHEN category IS NOT NULL THEN median(price) OVER (PARTITION BY category) END
            AS in_category
    FROM {_PRODUCTS})"""

PRODUCT_FEATURE_TABLE = f"""
SELECT asin, mean_rating, count_rating, category,
    list_min(map_values(sales_rank)) AS lowest_sales_rank, count_also_viewed,
    mean_price_also_viewed, mean_imputed_price, median_imputed_price, unknown_imputed_title
FROM {_PRODUCTS} JOIN ({RATING_FEATURES}) USING (asin) JOIN ({NEIGHBOR_FEATURES}) USING (asin)
JOIN ({IMPUTED_PRODUCTS}) USING (asin)"""
