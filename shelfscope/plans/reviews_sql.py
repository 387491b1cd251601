"""DuckDB SQL for the reviewer and rating queries."""

from shelfscope.plans.shared_sql import (
    CORRELATION,
    HELPFUL_VOTES,
    REVIEW_YEAR,
    TOP_CATEGORY,
    TOTAL_VOTES,
    finite,
    profiles,
)

REVIEW_VOTES_AND_YEAR = f"""
SELECT reviewer_id, asin, {HELPFUL_VOTES} AS helpful_votes, {TOTAL_VOTES} AS total_votes,
    {REVIEW_YEAR} AS review_year
FROM reviews"""

REVIEWER_PROFILE = profiles("reviews")

REVIEWER_PRICE_PROFILE = f"""
SELECT reviewer_id, number_products_rated, avg_ratings, priced_reviews, mean_price
FROM ({REVIEWER_PROFILE}) JOIN (
    SELECT reviewer_id, count(*) AS priced_reviews, avg(price) AS mean_price
    FROM reviews JOIN products USING (asin) WHERE isfinite(price) GROUP BY reviewer_id
) USING (reviewer_id)"""

REVIEWER_COHORTS = f"""
SELECT reviewing_since, count(*) AS reviewers, avg(number_products_rated) AS mean_products_rated,
    avg(avg_ratings) AS mean_avg_rating, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
    CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM ({REVIEWER_PROFILE}) WHERE reviewing_since IS NOT NULL GROUP BY reviewing_since"""

REVIEWS_PER_PRODUCT = f"""
SELECT asin, count({finite("overall")}) AS rating_count
FROM reviews WHERE asin IS NOT NULL GROUP BY asin"""

PRICED_REVIEWS = """
SELECT reviewer_id, asin, overall, price, title, brand
FROM reviews JOIN products_raw USING (asin) WHERE isfinite(overall) AND isfinite(price)"""

CATEGORY_YEAR_RATINGS = f"""
SELECT {TOP_CATEGORY} AS category, {REVIEW_YEAR} AS review_year, count(*) AS review_rows,
    count(DISTINCT reviewer_id) AS reviewers, avg({finite("overall")}) AS mean_rating,
    CAST(coalesce(sum({HELPFUL_VOTES}), 0) AS BIGINT) AS helpful_votes,
    CAST(coalesce(sum({TOTAL_VOTES}), 0) AS BIGINT) AS total_votes
FROM reviews JOIN products USING (asin)
WHERE category IS NOT NULL AND review_year IS NOT NULL GROUP BY category, review_year"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY count_rating DESC, asin) AS INTEGER)
        AS rank,
    asin, title, count_rating, mean_rating
FROM (SELECT {TOP_CATEGORY} AS category, asin, title, count(*) AS count_rating,
        avg(overall) AS mean_rating
    FROM reviews JOIN products USING (asin)
    WHERE isfinite(overall) AND category IS NOT NULL GROUP BY category, asin, title)
QUALIFY rank <= 10"""

PRICE_RATING_CORR_BY_CATEGORY = f"""
SELECT category, pairs, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation
FROM (SELECT {TOP_CATEGORY} AS category, count(*) AS pairs, {CORRELATION} AS r
    FROM reviews JOIN products USING (asin)
    WHERE isfinite(overall) AND isfinite(price) AND category IS NOT NULL GROUP BY category)"""

BASELINE_RMSE = """
WITH predicted AS (
    SELECT overall,
        (sum(overall) OVER () - overall) / nullif(count(*) OVER () - 1, 0) AS by_all,
        CASE WHEN asin IS NOT NULL THEN
            (sum(overall) OVER product - overall) / nullif(count(*) OVER product - 1, 0)
        END AS by_product,
        CASE WHEN reviewer_id IS NOT NULL THEN
            (sum(overall) OVER author - overall) / nullif(count(*) OVER author - 1, 0)
        END AS by_author
    FROM reviews WHERE isfinite(overall)
    WINDOW product AS (PARTITION BY asin), author AS (PARTITION BY reviewer_id))
SELECT 'global' AS predictor, count(*) AS n, sqrt(avg((by_all - overall) ^ 2)) AS rmse
FROM predicted
UNION ALL
SELECT 'product', count(*), sqrt(avg((coalesce(by_product, by_all) - overall) ^ 2))
FROM predicted
UNION ALL
SELECT 'reviewer', count(*), sqrt(avg((coalesce(by_author, by_all) - overall) ^ 2))
FROM predicted"""
