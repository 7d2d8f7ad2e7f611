"""Test that every job with a SQL definition returns the same rows as that SQL run in DuckDB."""

import inspect
from pathlib import Path

import pytest

from listing_ledger.plans.catalog import JOBS
from listing_ledger.plans.sql import SqlLibrary
from tests.support.ahead import run_in_background
from tests.support.tables import assert_matches_sql

SQL = SqlLibrary()
JOBS_WITH_SQL = [name for name in JOBS if name in SQL]


@pytest.fixture(scope="module")
def compare(spark, data_dir):
    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL.statement(name))

    yield from run_in_background(assert_job_matches_sql, JOBS_WITH_SQL)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(compare, name):
    compare(name)


def test_sql_file_is_in_same_directory_as_its_job():
    assert all(
        SQL.files[name].parent == Path(inspect.getfile(JOBS[name])).parent
        for name in JOBS_WITH_SQL
    )
