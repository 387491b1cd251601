"""Tests for URL filtering, compared against brute-force rule matching. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfscope.llm import digest_index, queries, queries_sql
from shelfscope.llm.url_filter import apply_url_rules
from shelfscope.operators.reshape import create_local_dataframe
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan

RULE_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(params=["indexed", "joined"])
def either_way(request):
    """Return options for each strategy: an index lookup, or a join when the rules exceed the index size limit."""
    if request.param == "indexed":
        return {}
    request.getfixturevalue("as_if_large")
    return {"max_index_bytes": 10}


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = create_local_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).withColumn("rule", lit(1))
    return apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    ).collect()


def test_query_matches_sql_without_shuffle(spark, shop):
    result = queries.url_verdicts(spark, shop)
    assert "Exchange" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)
    assert_matches_sql(result, shop, queries_sql.URL_VERDICTS)


def test_handles_edge_case_urls(spark, either_way):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "x://A.Example.COM/en/?a#b",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/1",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?y://net/es/", "example.com", "", None, "allow"),
        ("://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("x://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        *[
            (
                f"x://example.com{long_path}",
                "example.com",
                long_path,
                "example.com/en/",
                "block",
            )
        ]
        * 2,
    ]
    urls = [row[0] for row in expected]
    assert_same_rows(
        collect_url_verdicts(spark, urls, queries.URL_RULES, **either_way), expected
    )


def test_matches_rules_across_multiple_index_files(spark, monkeypatch, either_way):
    monkeypatch.setattr(digest_index, "FILE_BYTES", 1000)
    rng = random.Random(6)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(2, 4)))
        return host, "".join(rng.choices(["/", "/x", "/ü"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(1000)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        rule_and_verdict = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )
        expected.append((f"x://{host}{path}", host, path, *rule_and_verdict))
    invalid_rules = [(None, "/", "allow"), ("a", "x", "allow"), ("a", "/", None)]
    urls = [row[0] for row in expected]
    assert_same_rows(
        collect_url_verdicts(
            spark, urls, rules + invalid_rules, default="block", **either_way
        ),
        expected,
    )


def test_key_collisions_are_resolved_by_string_comparison():
    entries = pa.table(
        {"key": [7, -3, 7, 7], "string": ["a", "b", "c", "d"], "flag": [1, 2, 3, 4]}
    )
    index_bytes = np.frombuffer(digest_index.serialize(entries), np.uint8)
    flags = digest_index.probe(
        index_bytes, np.array([7, 7, 7, -3, 9, -9]), pa.array(list("daxbdb"))
    )
    assert flags.tolist() == [4, 1, -1, 2, -1, -1]


def test_handles_empty_pages_table(spark, either_way):
    assert collect_url_verdicts(spark, [], queries.URL_RULES, **either_way) == []


def test_handles_empty_rules_table(spark):
    assert collect_url_verdicts(spark, ["x://a/"], []) == [
        ("x://a/", "a", "/", None, "allow")
    ]
