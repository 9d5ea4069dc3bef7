"""Compare each job that has a reference SQL query with the result of that query."""

import pytest

from estatebook.cli import JOBS
from estatebook.specification import build_sql, statements
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", sorted(JOBS.keys() & statements().keys()))
def test_job_matches_reference_sql(name, spark, source, duck):
    result_df = JOBS[name](spark, source)
    expected = duck.sql(build_sql(name))
    expected_rows = expected.fetchall()
    assert expected_rows
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected_rows)
