"""Check that every query expressible in SQL exactly matches the result of its reference SQL in DuckDB."""

import pytest

from tapewatch.queries import catalog
from tapewatch.queries.sql import load_statements
from tests.comparing import assert_same_rows, plans_run, run_sql

QUERIES = catalog()
SQL_STATEMENTS = load_statements()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_and_avoids_unscalable_operators(spark, data_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    with plans_run(spark) as plans:
        assert_same_rows(QUERIES[name](spark, data_dir), expected)
    assert plans
    assert not [
        operator
        for plan in plans
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_same_rows(result, run_sql(SQL_STATEMENTS[name], empty_dir))
    else:
        assert result.count() == (4 if name == "learned_rule_weights" else 0)
