"""Every job that has DuckDB SQL stating its result returns the same rows as that SQL (sf0.01 sample)."""

from __future__ import annotations

import pytest

from helio import jobs, jobs_sql
from tests.compare import diff, duckdb_over

CASES = sorted(n[: -len("_SQL")].lower() for n in dir(jobs_sql) if n.endswith("_SQL") and n != "BASE_CTES_SQL")


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf01, con, name):
    job = getattr(jobs, name)
    got = job(spark, sf01)
    sql = getattr(jobs_sql, f"{name.upper()}_SQL")
    want = con.execute(sql).fetchall()
    rows = got.collect()
    assert len(got.columns) == len(con.execute(sql).description)
    problem = diff(rows, want)
    assert problem is None, problem
