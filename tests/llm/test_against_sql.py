"""Compare jobs that have a SQL equivalent against DuckDB on the sample corpus."""

import duckdb
import pytest

from estatebook import Output
from estatebook.cli import main
from estatebook.llm import jobs
from estatebook.specification import build_sql
from tests.llm.support import sample_corpus
from tests.support import assert_same_rows

# Maps each job to the reference SQL statement that produces its leading columns.
STATEMENTS = {
    "license_scan": "license_mentions",
    "near_copy_groups": "near_copy_groups",
    "benchmark_contamination": "benchmark_contamination",
    "web_archive": "web_archive",
    "hard_negatives": "hard_negatives",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_cli_job_matches_reference_sql(name, request, spark, output):
    source = request.config.getoption("--tables") or sample_corpus("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        expected = connection.sql(build_sql(STATEMENTS[name]))
        expected_columns = expected.columns
        expected_rows = expected.fetchall()

    main([name, source, "--output", output], jobs.JOBS)
    result_df = Output(spark, output).read("result")
    assert result_df.columns[: len(expected_columns)] == expected_columns
    assert_same_rows(result_df.select(expected_columns).collect(), expected_rows)
