"""Check every query with an exact result against an independent DuckDB SQL implementation."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from quotemill.catalogue import PACKAGES, discover_queries
from tests.comparing import assert_matches_sql

CASES = {
    name: (query, sql)
    for package in PACKAGES
    if find_spec(module := f"quotemill.{package}.duckdb_sql")
    for name, query in discover_queries(package).items()
    if (sql := getattr(import_module(module), name.upper(), None))
}


def compare(spark, folder: str, name: str) -> None:
    query, sql = CASES[name]
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_market) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since no single query saturates the machine."""
    selected_tests = (
        t for t in request.session.items if t.originalname == "test_query_matches_sql"
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, rough_market, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("no_broadcast", "many_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "backfill_prices",
        "build_models_quarantined",
        "capped_index_weights",
        "fct_lookback_merge",
        "momentum_quintiles",
        "sector_daily_returns",
        "stream_quality_monitor",
    ],
)
def test_query_matches_sql_with_large_cluster_plans(spark, rough_market, name):
    compare(spark, rough_market, name)
