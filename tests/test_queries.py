"""Compare each built-in query with its DuckDB SQL equivalent on sample, edge-case and empty data."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tillbook.cli import discover_queries

QUERIES = discover_queries()

# Approximate, iterative and collation-based queries. Tested with their own modules, mostly against brute force.
WITHOUT_SQL = {
    "adjusted_discount_effect",
    "approx_frequent_keys",
    "customer_segments",
    "discount_model_error",
    "discount_recheck",
    "discount_status_model",
    "recover_until_stable",
    "spelling_variants",
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
def test_query_matches_reference_sql(spark, folders, name, data):
    sql_module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    result = QUERIES[name](spark, str(folders[data]))
    assert_matches_sql(result, getattr(sql_module, name.upper()), folders[data])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_query_without_sql_handles_empty_input(spark, folders, name):
    expected_counts = {"adjusted_discount_effect": 2, "discount_model_error": 1}
    assert len(
        QUERIES[name](spark, str(folders["empty"])).collect()
    ) == expected_counts.get(name, 0)
