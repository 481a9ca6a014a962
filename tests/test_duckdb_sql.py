"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from strata import jobs
from strata.plans import duckdb_sql
from tests.compare import diff_multisets, duckdb_over, rows_of_duckdb, rows_of_spark

JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower() for name in dir(duckdb_sql)
    if name.endswith("_SQL") and not name.startswith("_")
    and hasattr(jobs, name[: -len("_SQL")].lower()))


def _check(spark, source_dir, con, name):
    df = getattr(jobs, name)(spark, source_dir)
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    expected = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, sql)
    problem = diff_multisets(got, want)
    assert not problem, problem


@pytest.fixture(scope="module")
def con(medium_dir):
    return duckdb_over(medium_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_duckdb_sql(spark, medium_dir, con, name):
    _check(spark, medium_dir, con, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_duckdb_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """Tables with NULLs, repeated rows and repeated keys."""
    _check(spark, odd_dir, odd_con, name)
