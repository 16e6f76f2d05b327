"""Tests that compare query results with their reference SQL specs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from questlens.plans.catalog import all_queries
from questlens.plans.specs import list_spec_names, load_spec_sql
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SPECS = [name for name in list_spec_names() if name in QUERIES]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently since a small query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(results, request, name, tables):
    expected = run_sql(load_spec_sql(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SPECS))
def test_query_without_sql_spec_accepts_empty_tables(results, name, tables):
    forecast_slots = 3 * 168
    expected_count = forecast_slots if name == "hourly_traffic_forecast" else 0
    assert results[name, tables].result().num_rows == expected_count
