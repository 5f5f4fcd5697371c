"""Row-by-row Python reference implementations of jobs that SQL cannot express. They share no code with the library."""

from tests.brute_force import feeds, files, gazette, records
from tests.support import sql_rows
from wardlake.statements import get_statements_by_job

JOBS = {
    job.__name__: job
    for module in (feeds, files, gazette, records)
    for job in module.JOBS
}


def expected_rows(job_name: str, data_dir: str) -> list[dict]:
    """Return a job's expected rows from its Python reference implementation, falling back to its SQL statement."""
    return (
        list(JOBS[job_name](data_dir))
        if job_name in JOBS
        else sql_rows(data_dir, get_statements_by_job()[job_name])
    )
