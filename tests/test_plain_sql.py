"""Test each job against its reference SQL query, where one exists."""

from importlib.resources import files

import pytest

from runlens.cli import JOBS
from tests.support.compare import assert_same_rows, run_reference_sql

SQL_FILES = [
    path
    for package in ("runlens.plans", "runlens.streaming")
    for path in files(package).rglob("*.sql")
]
JOBS_WITH_SQL = sorted(
    path.stem for path in SQL_FILES if path.stem != "shared_definitions"
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folder, name):
    assert_same_rows(JOBS[name](spark, folder), run_reference_sql(JOBS[name], folder))
