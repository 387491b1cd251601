"""DuckDB SQL for the one-hop queries on the related-product graph."""

from shelfscope.plans.shared_sql import EDGES, finite

RELATION_EDGES = f"SELECT src, relation, position, dst FROM {EDGES}"

RELATED_ID_SET = f"""
SELECT dst AS related_asin, count(*) AS mentions, count(DISTINCT src) AS referrers,
    dst IN (SELECT asin FROM products) AS in_catalog
FROM {EDGES} GROUP BY dst"""

NEIGHBOR_PRICE_LOOKUP = f"""
SELECT src, dst, {finite("near.price")} AS src_price, {finite("far.price")} AS dst_price
FROM {EDGES} JOIN products near ON near.asin = src JOIN products far ON far.asin = dst
WHERE relation = 'also_viewed'"""

NEIGHBOR_FEATURES = f"""
SELECT asin, mean_price_also_viewed, count_also_viewed
FROM products LEFT JOIN (
    SELECT src, avg({finite("price")}) AS mean_price_also_viewed, count(*) AS count_also_viewed
    FROM {EDGES} LEFT JOIN products ON asin = dst WHERE relation = 'also_viewed' GROUP BY src
) ON asin = src"""

NEIGHBOR_RATING_FEATURES = f"""
SELECT src AS asin, relation, count(*) AS neighbors,
    avg({finite("price")}) AS mean_neighbor_price, count(rating) AS rated_neighbors,
    avg(rating) AS mean_neighbor_rating
FROM {EDGES} LEFT JOIN products far ON far.asin = dst LEFT JOIN (
    SELECT asin, nullif(avg({finite("overall")}), 0) AS rating FROM reviews GROUP BY asin
) rated ON rated.asin = far.asin
GROUP BY src, relation"""
