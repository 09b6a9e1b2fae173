"""Every query with a SQL definition must return the same result as that SQL."""

from __future__ import annotations

import pytest

from tallycast.queries.catalog import all_queries
from tallycast.queries.definitions import sql_sources
from tests.awkward_tables import write_edge_case_tables
from tests.support import SqlResults, assert_same_rows, physical_plan

QUERIES = all_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in sql_sources()]

# Scaled counts are very small, and must be exactly 0 wherever the raw counts are 0.
EXACT_NEAR_ZERO_QUERIES = {
    "county_features",
    "state_features",
    "naive_forecast",
    "forecast_in_counts",
}
LENGTH_SENSITIVE_QUERIES = [
    "gaussian_smooth",
    "lag_features",
    "trend_forecast",
    "forecast_outlook",
    "recursive_forecast",
    "best_model_forecast",
    "publish_reports",
]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(request, spark, name, tables):
    result = QUERIES[name](spark, request.getfixturevalue(f"{tables}_folder"))
    expected = request.getfixturevalue(f"{tables}_sql")[name]
    assert expected.num_rows > 0
    assert_same_rows(
        result, expected, near_zero=0 if name in EXACT_NEAR_ZERO_QUERIES else 1e-7
    )
    assert not any(
        join in physical_plan(result)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )


@pytest.mark.parametrize("dates", [1, 2, 9])
@pytest.mark.parametrize("name", LENGTH_SENSITIVE_QUERIES)
def test_query_matches_sql_definition_on_short_history(spark, tmp_path, name, dates):
    folder = write_edge_case_tables(tmp_path, days=dates + 1)
    assert_same_rows(
        QUERIES[name](spark, folder), SqlResults(folder)[name], near_zero=1e-7
    )
