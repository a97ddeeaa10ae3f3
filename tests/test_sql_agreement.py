"""Every job with a SQL statement returns the same rows in Spark as in DuckDB."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import sql

from .compare import diff, duckdb_rows
from .conftest import data_root


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sql.job_names())
def test_job_matches_sql(spark, job, sample):
    root = data_root(sample)
    df = getattr(jobs, job)(spark, root)
    cols, expected = duckdb_rows(root, sql.statement(job))
    assert df.columns == cols
    problems = diff(df.collect(), expected)
    assert not problems, "\n".join(problems)
