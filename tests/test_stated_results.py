"""Every job with a reference SQL query must match that query's rows, column names and types."""

import inspect
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from brandweave.cli import discover_jobs
from tests.support import REFERENCE_SQL_PATHS, rows, run_reference_sql


@pytest.mark.parametrize("name", REFERENCE_SQL_PATHS)
def test_job_matches_reference_sql(spark, on_all_tables, name):
    job = discover_jobs()[name]

    @on_all_tables
    def check(data, output_dir):
        audit_kwargs = {"audit_table": f"audit_{Path(output_dir).name}"}
        result_df = job(
            spark,
            data,
            **(
                audit_kwargs
                if "audit_table" in inspect.signature(job).parameters
                else {}
            ),
        )
        expected = run_reference_sql(job, data)
        assert (
            result_df.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
        assert rows(result_df) == rows(expected)
