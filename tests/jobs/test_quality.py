import pytest

from quayside.quality import expected, queries

EXPECTED_SQL = {
    queries.not_null_check: expected.NOT_NULL_CHECK,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])
