"""Test every query with a fully determined result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shelfscope.plans.directory import all_queries
from tests.helpers import (
    assert_matches_sql,
    lowered_thresholds,
    get_physical_plan,
    get_reference_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def check(spark, data_dir, query):
    result_df = query(spark, data_dir)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)
    assert_matches_sql(result_df, data_dir, get_reference_sql(query))


@pytest.fixture(
    scope="module", params=["awkward_shop", "empty_shop", "shop", "shop as if large"]
)
def outcomes(request, spark):
    """Check the selected queries concurrently, since a single query leaves most cores idle."""
    fixture_name, _, scale_suffix = request.param.partition(" ")
    data_dir = request.getfixturevalue(fixture_name)
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = {test.callspec.params["name"] for test in tests}
    with (
        lowered_thresholds(spark) if scale_suffix else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, data_dir, QUERIES_WITH_SQL[name])
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
