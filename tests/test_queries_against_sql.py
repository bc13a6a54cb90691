"""Tests that each query matches its DuckDB reference SQL, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import (
    assert_documented_columns,
    assert_same_table,
    data_dir,
    run_sql,
)
from tests.samples import END, write_data
from upliftspark.queries.catalog import QUERIES


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module", params=["given", "planted", "degenerate"])
def tables(request, planted, tmp_path_factory) -> str:
    """Return the directory of the provided, edge-case or degenerate dataset.

    The degenerate dataset has empty logs and single-class members that differ only by ID.
    """
    if request.param == "degenerate":
        population = [[(member_id, END, 0, 1) for member_id in (3, -1, 2)], [], [], []]
        return write_data(tmp_path_factory.mktemp("degenerate"), population, population)
    return planted if request.param == "planted" else data_dir("sf0.01")


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Run the selected queries in a thread pool ahead of the comparisons and yield their futures by name."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, tables)
        assert_documented_columns(name, result_df)
        return result_df.toArrow()

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, tables, name):
    assert_same_table(results[name].result(), run_sql(tables, REFERENCE_SQL[name]))
