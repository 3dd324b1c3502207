"""Compare every plan that has an exact result with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.plans import sql
from orderloom.plans.registry import get_all_plans
from tests.helpers import assert_same_rows, run_named_query


@pytest.fixture(scope="module")
def folders(medium_dir, odd_dir, empty_dir):
    return {"usual": medium_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases in a thread pool, since a single small job would leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan_matches_sql
    ]

    def run_plan(name, tables):
        return get_all_plans()[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_named_query(name, folders[tables])
    )


@pytest.mark.parametrize("name", sql.names())
def test_reference_sql_returns_rows_on_edge_case_tables(odd_dir, name):
    assert run_named_query(name, odd_dir).num_rows > 0
