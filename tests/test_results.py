"""Compare each deterministic job with an independent reference implementation on generated and hand-built tables."""

from __future__ import annotations

import pytest

from tests import brute_force
from tests.support import assert_same_rows, sql_rows
from wardlake.catalog import JOBS
from wardlake.statements import get_statements_by_job

STATEMENTS = get_statements_by_job()


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_reference(spark, data_dir, job):
    expected = sql_rows(data_dir, STATEMENTS[job])
    assert expected
    assert_same_rows(JOBS[job](spark, data_dir), expected)


@pytest.mark.parametrize("job", brute_force.JOBS)
def test_job_matches_python_reference(spark, data_dir, job):
    expected = list(brute_force.JOBS[job](data_dir))
    assert expected
    assert_same_rows(JOBS[job](spark, data_dir), expected)
