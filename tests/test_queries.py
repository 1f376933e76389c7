"""Tests that run every query on sample, edge-case and empty tables and compare results with the reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoplake.catalog import QUERIES
from shoplake.sql_definitions import load_definition, has_definition
from tests.support import assert_matches_sql, collect_arrow


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Run the selected test cases concurrently, since a single query would leave most cores idle."""

    def run_query(name: str, shop: str):
        return collect_arrow(QUERIES[name](spark, shops[shop]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, shops, name, shop):
    assert_matches_sql(results[name, shop].result(), shops[shop], load_definition(name))


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_definition(name)])
@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    results, name, shop
):
    assert (results[name, shop].result().num_rows == 0) == (shop == "empty")


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in documentation] == []
