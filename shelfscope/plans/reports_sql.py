"""DuckDB SQL for the reports that do not require model training."""

from shelfscope.plans.catalog_sql import (
    IMPUTED_PRODUCTS,
    RATING_FEATURES,
    SALES_RANK_FEATURES,
)
from shelfscope.plans.graph_sql import NEIGHBOR_FEATURES
from shelfscope.plans.models_sql import USABLE_TEST_EXAMPLES
from shelfscope.plans.quality_sql import (
    CATEGORY_COUNTS,
    MISSING_PERCENT,
    PEARSON_CORR,
    PRICE_SUMMARY,
)
from shelfscope.plans.shared_sql import (
    validated_records,
    cleaned_table,
    summary_statistics,
    finite,
    profiles,
    rounded,
    with_decoded,
)
from shelfscope.schemas import PRODUCT_CSV, PRODUCTS_RAW, REVIEW_CSV, REVIEWS


def _moments(feature: str, with_deviation: bool = False) -> str:
    stddev_sql = (
        f"stddev_samp({feature}) AS stddev_{feature}," if with_deviation else ""
    )
    return f"""avg({feature}) AS mean_{feature}, var_samp({feature}) AS variance_{feature},
        {stddev_sql} count(*) - count({feature}) AS num_nulls_{feature}"""


_STATISTICS = ("mean", "std", "minimum", "p25", "p50", "p75", "maximum")
_METRICS = "number_products_rated avg_ratings reviewing_since helpful_votes total_votes".split()

REVIEWER_REPORT = f"WITH reviewers AS ({profiles(cleaned_table(REVIEWS))})" + " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, n, {", ".join(f"{rounded(s)} AS {s}" for s in _STATISTICS)}
    FROM (SELECT {summary_statistics(metric)} FROM reviewers)""" for metric in _METRICS
)

PRODUCT_REVIEW_COUNT_REPORT = f"""
SELECT {summary_statistics("ratings")}
FROM (SELECT count(overall) AS ratings FROM {cleaned_table(REVIEWS)} WHERE asin IS NOT NULL GROUP BY asin)
"""

QUALITY_AUDIT = f"""
WITH listings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS listing FROM {with_decoded(cleaned_table(PRODUCTS_RAW))}),
connected AS (
    SELECT listing
    FROM (SELECT listing, unnest(flatten(map_values(related_value))) AS id FROM listings)
    WHERE id IN (SELECT asin FROM listings)),
answers (question, item, answer) AS (
    SELECT 'q1_' || replace(table_name, '_raw', ''), column_name, missing_percent
    FROM ({MISSING_PERCENT})
    UNION ALL
    SELECT 'q2', '', correlation FROM ({PEARSON_CORR})
    UNION ALL
    SELECT 'q3', unnest(['mean', 'std', 'min', '50%', 'max']),
        unnest([mean, std, minimum, median, maximum])
    FROM ({PRICE_SUMMARY})
    UNION ALL
    SELECT 'q4', category, products FROM ({CATEGORY_COUNTS})
    UNION ALL
    SELECT 'q5', '', least(count(*), 1) FROM {cleaned_table(REVIEWS)} ANTI JOIN listings USING (asin)
    UNION ALL
    SELECT 'q6', '', least(count(*), 1) FROM listings ANTI JOIN connected USING (listing)
    WHERE cardinality(related_value) > 0)
SELECT question, item, {rounded("answer")} AS value FROM answers"""

REPORTS_FROM_CSV = f"""
WITH review_records AS MATERIALIZED {validated_records(REVIEW_CSV, REVIEWS, export_names=True)},
product_records AS MATERIALIZED {validated_records(PRODUCT_CSV, PRODUCTS_RAW, export_names=True)},
reviews AS (FROM review_records WHERE reason IS NULL),
products_raw AS (FROM product_records WHERE reason IS NULL),
outcomes AS (
    SELECT unnest(['sound', 'no_header', 'bad_quoting', 'field_count', 'bad_number']) AS item)
SELECT question AS section, item, value FROM ({QUALITY_AUDIT})
UNION ALL
SELECT metric, unnest({["n", *_STATISTICS]}), unnest([n, {", ".join(_STATISTICS)}])
FROM ({REVIEWER_REPORT})
UNION ALL
SELECT 'review_csv', item, count(record_no)
FROM outcomes LEFT JOIN review_records ON item = coalesce(reason, 'sound') GROUP BY item
UNION ALL
SELECT 'product_csv', item, count(record_no)
FROM outcomes LEFT JOIN product_records ON item = coalesce(reason, 'sound') GROUP BY item"""

CATALOG_OVERVIEW = f"""
SELECT count(*) AS count_total, avg({finite("price")}) AS mean_price FROM products"""

RATING_REPORT = f"""
SELECT count(*) AS count_total, {_moments("mean_rating")}, {_moments("count_rating")}
FROM ({RATING_FEATURES})"""

SALES_RANK_REPORT = f"""
SELECT count(*) AS count_total, avg(best_sales_rank) AS mean_best_sales_rank,
    var_samp(best_sales_rank) AS variance_best_sales_rank,
    count(*) - count(category) AS num_nulls_category,
    count(DISTINCT category) AS count_distinct_category,
    count(*) - count(best_sales_category) AS num_nulls_best_sales_category,
    count(DISTINCT best_sales_category) AS count_distinct_best_sales_category
FROM ({SALES_RANK_FEATURES})"""

NEIGHBOR_REPORT = f"""
SELECT count(*) AS count_total, {_moments("mean_price_also_viewed", with_deviation=True)},
    {_moments("count_also_viewed", with_deviation=True)}
FROM ({NEIGHBOR_FEATURES})"""

IMPUTATION_REPORT = f"""
SELECT count(*) AS count_total, {_moments("mean_imputed_price")},
    {_moments("median_imputed_price")},
    count(*) FILTER (title IS NULL OR title = '') AS num_unknowns_unknown_imputed_title
FROM ({IMPUTED_PRODUCTS})"""

_REPORT_ROWS = {
    "catalog_overview": "products",
    "rating_report": "products",
    "sales_rank_report": f"({SALES_RANK_FEATURES})",
    "neighbor_report": "products",
    "imputation_report": "products",
    "title_embedding_report": "product_processed",
    "category_encoding_report": "product_processed WHERE category IS NOT NULL",
    "rating_model_report": f"({USABLE_TEST_EXAMPLES})",
    "model_selection_report": f"({USABLE_TEST_EXAMPLES})",
}

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT {position} AS position, '{report}' AS report, count(*) AS rows_covered FROM {source}"
    for position, (report, source) in enumerate(_REPORT_ROWS.items())
)
