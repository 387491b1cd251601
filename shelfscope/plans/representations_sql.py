"""DuckDB SQL for the title and category queries that need no model training."""

# DuckDB lowercases each character independently, so handle Unicode's two special casing rules
# explicitly: the dotted capital I and the word-final sigma.
_LOWER_CASE_TITLE = r"""lower(regexp_replace(
    replace(title, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"""

TOKENIZE_TITLES = f"""
SELECT asin, coalesce(string_split({_LOWER_CASE_TITLE}, ' '), []) AS title_array
FROM product_processed"""

TITLE_VOCABULARY = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(title_array) AS word FROM ({TOKENIZE_TITLES}))
GROUP BY word HAVING occurrences >= 100"""

CATEGORY_INDEX = """
SELECT category,
    CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS category_index,
    count(*) AS product_count
FROM product_processed WHERE category IS NOT NULL GROUP BY category"""
