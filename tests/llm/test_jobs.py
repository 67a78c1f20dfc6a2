"""Test that jobs run through the CLI match their DuckDB reference queries."""

import duckdb
import pytest

from fieldlake.llm import jobs_sql
from fieldlake.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "table"), [("repeated_span_report", "documents"), ("url_verdicts", "pages")]
)
def test_job_output_matches_duckdb_query(spark, sample_dir, tmp_path, job, table):
    main([job, sample_dir, f"{tmp_path}/out"], spark)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
        actual = connection.sql(f"FROM '{tmp_path}/out/*.parquet'")
        expected = connection.sql(getattr(jobs_sql, job.upper()))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())
