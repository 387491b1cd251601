"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL deliberately uses the simplest approach, such as row-level joins, so that it independently
verifies the optimizations in the Spark plans instead of repeating them.
"""

from __future__ import annotations

from shelfscope.functions.missing import MISSING_TOKENS
from shelfscope.schemas import EXPORT_NAMES, Table

TOP_CATEGORY = "nullif(categories[1][1], '')"
REVIEW_YEAR = """CASE WHEN isfinite(unix_review_time)
    THEN 1970 + CAST(floor(unix_review_time / 31558149.7632) AS BIGINT) END"""
HELPFUL_VOTES, TOTAL_VOTES = (
    rf"TRY_CAST(regexp_extract(helpful, '^\[([0-9]{{1,9}}), ([0-9]{{1,9}})\]$', {group}) AS BIGINT)"
    for group in (1, 2)
)

_ESCAPE = r"""\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
_STRING = rf"""(?:"(?:[^"\\\x00-\x1f]|{_ESCAPE})*"|'(?:[^'\\\x00-\x1f]|{_ESCAPE})*')"""
_WHITESPACE = r"[ \t\r\n]*"
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def null_if_missing_token(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS!r} THEN {expr} END"


def null_if_missing(table: Table, column: str) -> str:
    return (
        finite(column)
        if column in table.numeric_columns
        else null_if_missing_token(column)
    )


def cleaned_table(table: Table) -> str:
    """Build a subquery that replaces the table's missing values with nulls."""
    columns = ", ".join(
        f"{null_if_missing(table, name)} AS {name}" for name in table.columns
    )
    return f"(SELECT {columns} FROM {table.name})"


def rounded(expr: str) -> str:
    """Build an expression that rounds half to even at two decimal places."""
    scaled = f"({expr}) * 100"
    return f"""(CASE WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e-7
        THEN 2 * ceil(floor({scaled}) / 2) ELSE round({scaled}) END / 100 + 0)"""


def summary_statistics(expr: str) -> str:
    """Build aggregates for the count, mean, standard deviation, min, max and exact quartiles."""
    value = f"CAST({expr} AS DOUBLE)"
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std,
        min({value}) AS minimum, quantile_cont({value}, 0.25) AS p25,
        quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75,
        max({value}) AS maximum"""


def profiles(reviews_table: str) -> str:
    """Build a query for the five profile metrics of each reviewer."""
    return f"""
    SELECT reviewer_id, count(asin) AS number_products_rated,
        avg({finite("overall")}) AS avg_ratings, min({REVIEW_YEAR}) AS reviewing_since,
        CAST(coalesce(sum({HELPFUL_VOTES}), 0) AS BIGINT) AS helpful_votes,
        CAST(coalesce(sum({TOTAL_VOTES}), 0) AS BIGINT) AS total_votes
    FROM {reviews_table} WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""


def validated_records(delivery: Table, table: Table, export_names: bool = False) -> str:
    """Build a subquery of non-header records with typed fields and a rejection ``reason``."""
    aliases = EXPORT_NAMES if export_names else {}
    raw_columns = ", ".join(
        f"""r.fields[least(list_position(h.fields, '{name}'),
            list_position(h.fields, '{aliases.get(name, name)}'))] AS {name}"""
        for name in table.columns
    )
    typed_columns = ", ".join(
        f"TRY_CAST({null_if_missing_token(f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table.schema
    )
    has_invalid_number = " OR ".join(
        f"NOT regexp_full_match({null_if_missing_token(name)}, '{_DECIMAL}')"
        for name in table.numeric_columns
    )
    return f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(record_text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
            FOR f IN regexp_extract_all(record_text || ',', '{_CSV_FIELD},')] END AS fields
        FROM {delivery.name}),
    bound AS (
        SELECT r.*, h.fields AS header, {raw_columns}
        FROM split r LEFT JOIN split h ON h.file_name = r.file_name AND h.record_no = 0
        WHERE r.record_no <> 0)
    SELECT file_name, record_no, record_text, {typed_columns},
        CASE WHEN header IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN {has_invalid_number} THEN 'bad_number' END AS reason
    FROM bound)"""


def with_decoded(listings_table: str) -> str:
    """Build a subquery that adds each nested column's decoded value as ``<name>_value``."""
    list_pattern = _sequence_pattern(r"\[", _STRING, r"\]")
    ranks_pattern = _sequence_pattern(
        r"\{", f"{_STRING}{_WHITESPACE}:{_WHITESPACE}-?(?:0|[1-9][0-9]*)", r"\}"
    )
    relations_pattern = _sequence_pattern(
        r"\{", f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{list_pattern}", r"\}"
    )
    paths_pattern = _sequence_pattern(r"\[", list_pattern, r"\]")
    return f"""(
    SELECT *,
        CASE WHEN list_count(map_values(rank_map)) = cardinality(rank_map)
            THEN rank_map END AS sales_rank_value,
        CAST(paths AS VARCHAR[][]) AS categories_value,
        CAST(CASE WHEN {_has_unique_keys("relations")} THEN relations END
            AS MAP(VARCHAR, VARCHAR[])) AS related_value
    FROM (SELECT *, {_as_json("sales_rank", ranks_pattern)} AS ranks,
            TRY_CAST(CASE WHEN {_has_unique_keys("ranks")} THEN ranks END
                AS MAP(VARCHAR, INTEGER)) AS rank_map,
            {_as_json("categories", paths_pattern)} AS paths, {_as_json("related", relations_pattern)} AS relations
        FROM {listings_table}))"""


def _sequence_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*)?{closing}"


def _has_unique_keys(document: str) -> str:
    return f"list_unique(json_keys({document})) = len(json_keys({document}))"


def _as_json(expr: str, pattern: str) -> str:
    """Build an expression that requotes text matching ``pattern`` as JSON, or else yields null."""
    return rf"""CAST(CASE WHEN regexp_full_match({expr}, $${_WHITESPACE}{pattern}{_WHITESPACE}$$)
        THEN array_to_string([
            CASE WHEN token[1] IN ('"', '''') THEN '"' || coalesce(array_to_string([
                CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END
                FOR piece IN regexp_extract_all(token[2:-2], '\\.|"|[^\\"]+')], ''), '') || '"'
            ELSE token END
            FOR token IN regexp_extract_all({expr}, $${_STRING}|[^'"]+$$)], '') END AS JSON)"""


EDGES = """(
    SELECT * FROM (
        SELECT asin AS src, entry.key AS relation,
            CAST(generate_subscripts(entry.value, 1) - 1 AS INTEGER) AS position,
            unnest(entry.value) AS dst
        FROM (SELECT asin, unnest(map_entries(related)) AS entry FROM products))
    WHERE dst IS NOT NULL)"""

CORRELATION = """CASE WHEN min(overall) < max(overall) AND min(price) < max(price)
    THEN corr(overall, price) END"""
