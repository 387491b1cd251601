"""Allow or block URLs by host and path.

Each task searches a memory-mapped index of the rules, which avoids shuffling the pages. If the
index is too large for an executor's disk, the lookup falls back to a join with the same result.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfscope.llm.arrays import mark_run_starts, counts_to_group_ids
from shelfscope.llm.digest_index import ABSENT, DigestIndex, build_index
from shelfscope.operators.joins import skew_join
from shelfscope.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Every executor stores the full index on disk. This limit fits about 200 million rules.
MAX_INDEX_BYTES = 2**33
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased; the path ends at ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. Existing columns with these names are replaced.

    ``rules`` has a ``host``, a ``path`` that is empty or starts with ``/``, and a ``verdict``. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. Precedence
    goes to the longest rule, then the longer host, then ``block``. If no rule matches, the verdict
    is ``default``. A null rule path is treated as empty. Rules with a missing host or an invalid
    verdict or path are ignored.
    """
    valid_rules = _normalize_rules(rules)
    block_flag = F.max((col("verdict") == BLOCK).cast("int")).alias("flag")
    entries = materialize(
        valid_rules.groupBy(concat("host", "path").alias("string")).agg(block_flag)
    )

    url = coalesce("url", lit(""))
    parsed = pages.drop(*_OUTPUT_COLUMNS).withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    if index := build_index(entries, max_index_bytes):
        matched = parsed.withColumn(
            "rule", _lookup_first_rule(_build_candidate_rules(valid_rules), index)
        )
    else:
        matched = _with_joined_rule(
            parsed, _build_candidate_rules(valid_rules), entries
        )
    verdict = when(col("rule.blocks"), BLOCK).when(~col("rule.blocks"), ALLOW)
    return matched.withColumns(
        {"rule": col("rule.rule"), "verdict": verdict.otherwise(default)}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.filter(is_valid).select(
        host.alias("host"), path.alias("path"), "verdict"
    )


def _build_candidate_rules(rules: DataFrame) -> Column:
    """Build an array of the rule strings that would match the URL, highest precedence first.

    Only combinations of host label count and path length that occur in ``rules`` need checking.
    """
    label_count = size(split("host", r"\.")).alias("labels")
    distinct_shapes = (
        rules.select(label_count, length("path").alias("length")).distinct().collect()
    )
    shapes_json = lit(json.dumps([shape.asDict() for shape in distinct_shapes]))
    shapes = from_json(shapes_json, "array<struct<labels:int,length:int>>")

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        rule = concat(host, left(col("path"), shape["length"]))
        return struct(length(rule), length(host), rule.alias("rule"))

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["length"] <= length("path")
    )
    return sort_array(transform(applicable_shapes, build_candidate), asc=False)["rule"]


def _lookup_first_rule(candidates: Column, index: DigestIndex) -> Column:
    """Return the first candidate found in the index as a struct of ``rule`` and ``blocks``."""

    def lookup_batch(candidate_lists: pa.Array, keys: pa.Array) -> pa.Array:
        rows = counts_to_group_ids(candidate_lists.value_lengths().to_numpy())
        strings = candidate_lists.flatten()
        flags = index.flags(keys.flatten().to_numpy(), strings)
        matches = np.flatnonzero(flags != ABSENT)
        first_matches = matches[mark_run_starts(rows[matches])]
        match_by_row = np.full(len(candidate_lists), -1)
        match_by_row[rows[first_matches]] = first_matches
        take_indices = pa.array(match_by_row, mask=match_by_row < 0)
        fields = strings.take(take_indices), pa.array(flags == 1).take(take_indices)
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])

    keys = transform(candidates, lambda candidate: xxhash64(candidate))
    return arrow_udf(lookup_batch, "rule string, blocks boolean")(candidates, keys)


def _with_joined_rule(
    pages: DataFrame, candidates: Column, entries: DataFrame
) -> DataFrame:
    """Add the same ``rule`` struct as ``_lookup_first_rule``, using a join instead of the index.

    Pages with identical candidates share one lookup.
    """
    keyed_pages = pages.select(
        struct("*").alias("page"), candidates.alias("candidates")
    )
    distinct_candidates = materialize(keyed_pages.select("candidates").distinct())
    exploded = distinct_candidates.select(
        "*", posexplode("candidates").alias("rank", "string")
    )
    rule = struct(col("string").alias("rule"), (col("flag") == 1).alias("blocks"))
    grouped_matches = skew_join(exploded, entries, "string").groupBy("candidates")
    first_matches = grouped_matches.agg(min_by(rule, "rank").alias("rule"))
    return skew_join(keyed_pages, first_matches, "candidates", "left").select(
        "page.*", "rule"
    )
