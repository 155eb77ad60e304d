"""Test that each named query matches its reference SQL exactly, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripmart.plans.catalog import get_queries, load_sql_statements

QUERIES = get_queries()
REFERENCE_SQL = load_sql_statements()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def compare_with_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Start the selected comparisons up front in parallel, as one alone leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    futures = {}
    for test in request.session.items:
        if "comparisons" in test.fixturenames:
            folder = test.callspec.params["folder"]
            name = test.callspec.params["name"]
            data_dir = request.getfixturevalue(folder)
            futures[folder, name] = pool.submit(compare_with_sql, spark, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).collect()
    if name == "approx_source_profile":
        assert result == [(None, 0, 0, 0, 0)]
    elif name == "audit_warehouse":
        assert all(rule["passed"] for rule in result)
    else:
        assert result == []
