"""Check that each query with a DuckDB reference statement returns the same rows as that statement.

Each query runs on the sample tables with default settings, and on edge-case tables using the large-data code paths.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import lanetide.queries
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import assert_same_records, collect_records, run_sql


def _discover_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    modules = {
        module_info.name: importlib.import_module(
            f"lanetide.queries.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(lanetide.queries.__path__)
    }
    return {
        name: (query, getattr(modules[f"{module_name}_sql"], name.upper()))
        for module_name, module in modules.items()
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(modules.get(f"{module_name}_sql"), name.upper())
        and name[0] != "_"
    }


QUERIES = _discover_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits for small Spark jobs."""
    setups = {
        "sample": (spark, data_dir),
        "awkward": (
            large_spark,
            write_edge_case_tables(tmp_path_factory.mktemp("tables")),
        ),
    }

    def compare(tables: str, name: str) -> None:
        (session, table_dir), (query, statement) = setups[tables], QUERIES[name]
        expected = run_sql(statement, table_dir)
        assert expected, "the tables should give this query something to return"
        assert_same_records(collect_records(query(session, table_dir)), expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_statement(
    comparisons: dict[tuple[str, str], Future], tables, name
):
    comparisons[tables, name].result()
