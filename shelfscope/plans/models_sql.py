"""DuckDB SQL for the model queries that do not require training."""

_HAS_VALID_FEATURES = (
    "len(features) = 12 AND len([x FOR x IN features IF isfinite(x)]) = 12"
)

USABLE_TEST_EXAMPLES = (
    f"SELECT * FROM ml_features_test WHERE isfinite(overall) AND {_HAS_VALID_FEATURES}"
)

FEATURE_VECTOR_SUMMARY = f"""
SELECT dataset, position, count(*) AS n,
    CASE WHEN abs(avg(entry)) < 1e-9 THEN 0 ELSE avg(entry) END AS mean,
    var_samp(entry) AS variance, min(entry) AS minimum, max(entry) AS maximum
FROM (SELECT dataset, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS position,
        unnest(features) AS entry
    FROM (SELECT 'train' AS dataset, features FROM ml_features_train
        UNION ALL SELECT 'test', features FROM ml_features_test)
    WHERE {_HAS_VALID_FEATURES})
GROUP BY dataset, position"""
