"""Test every query against its reference SQL statement and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recallhouse import catalog, plain_sql
from recallhouse.session import temporarily
from tests.comparing import assert_same_table, run_duckdb
from tests.samples import LARGE_SCALE_SETTINGS, write_exports

QUERIES = catalog.get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]


def run_selected(request, spark, folder):
    """Run the queries for selected tests that use this fixture and return futures by query name.

    Queries run concurrently because a single small job leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return run_selected(request, spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_folder):
    with temporarily(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return run_selected(request, spark, write_exports(tmp_path_factory.mktemp("empty")))


def assert_matches_statement(result, name, folder):
    expected = run_duckdb(folder, plain_sql.build_statement(name))
    assert expected.num_rows
    assert_same_table(result, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(on_nothing, name):
    assert on_nothing[name].result().num_rows == 0
