"""Test that every deterministic query matches the reference SQL in its sibling `sql` module."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import find_queries
from tests.support import (
    LARGE_DATA_SIMULATION_CONF,
    assert_same_rows,
    changed_settings,
    run_sql,
)

QUERIES = find_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.rpartition(".")[0] + ".sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark):
    """Yield a future per selected query, checking them concurrently on one dataset to save time."""
    dataset = request.param
    folder = request.getfixturevalue(f"{dataset}_data")
    data_dir = str(folder / "sf0.01") if dataset == "sample" else folder
    tests = [item for item in request.session.items if "checks" in item.fixturenames]
    query_names = [
        t.callspec.params["name"]
        for t in tests
        if t.callspec.params["checks"] == dataset
    ]
    with (
        changed_settings(
            spark, LARGE_DATA_SIMULATION_CONF if dataset == "awkward" else {}
        ),
        ThreadPoolExecutor(6) as pool,
    ):
        yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
