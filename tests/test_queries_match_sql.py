"""Check every query expressible in plain SQL against its reference SQL run in DuckDB."""

import importlib
import importlib.util

import pytest

from almoner.catalog import QUERIES
from almoner.jobs.concurrency import run_concurrently
from tests.support import assert_same, rows, run_sql


def get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a separate session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, without_broadcasts, medium_dir, awkward_dir, empty_dir, name
):
    def assert_matches_sql(session, data_dir: str) -> None:
        expected = run_sql(get_reference_sql(name), data_dir)
        try:
            assert expected.num_rows > 0 or data_dir == empty_dir
            assert_same(QUERIES[name](session, data_dir), expected)
        except AssertionError as error:
            error.add_note(f"Tables: {data_dir}")
            raise

    cases = [(spark, medium_dir), (without_broadcasts, awkward_dir), (spark, empty_dir)]
    run_concurrently(spark, lambda case: assert_matches_sql(*case), cases)
