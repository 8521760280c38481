"""Verify that every job with a reference SQL query matches the result computed by DuckDB."""

import pytest

from holdfast.jobs import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize(
    "tables", ["supplied_tables", "spoiled_tables", "empty_tables"]
)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    job = JOBS_WITH_SQL[name]
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, input_dir), get_reference_sql(job), input_dir)
