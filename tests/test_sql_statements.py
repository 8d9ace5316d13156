"""Check that each job with an equivalent SQL statement matches DuckDB's result for it."""

from importlib.resources import files

import pytest

from ledgerloom import cli
from ledgerloom.plans import sql
from tests.support import assert_same_rows, result_of, run_duckdb_query

SQL_JOBS = [
    job
    for name, job in cli.get_jobs().items()
    if (files(sql) / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_duckdb_result(spark, sample, job):
    expected = run_duckdb_query(sample, sql.load_statement(job.__name__))
    assert expected
    assert_same_rows(result_of(spark, sample, job), expected)
