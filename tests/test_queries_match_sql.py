"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import zonalis.queries
from tests.compare import assert_same_rows, run_sql


def _discover_sql_queries() -> dict:
    queries = {}
    for module_info in pkgutil.iter_modules(
        zonalis.queries.__path__, "zonalis.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if reference_sql := getattr(module, f"{name.upper()}_SQL", None):
                queries[name] = query, reference_sql
    return queries


SQL_QUERIES = _discover_sql_queries()


@pytest.fixture(scope="session")
def outcomes(request, spark, big_spark, data_dir, awkward_dir):
    """Yield futures holding the actual and expected results of each selected test case.

    Cases run concurrently because a small job leaves most cores idle. The edge-case ("awkward")
    tables use the session with broadcast joins disabled, which covers the salted plans.
    """
    setups = {"standard": (spark, data_dir), "awkward": (big_spark, awkward_dir)}

    def run_case(tables: str, name: str):
        session, input_dir = setups[tables]
        query, reference_sql = SQL_QUERIES[name]
        return query(session, input_dir).toArrow(), run_sql(reference_sql, input_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module.__name__ == __name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["standard", "awkward"])
def test_query_matches_reference_sql(outcomes, tables, name):
    actual, expected = outcomes[tables, name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
