"""Every job that has reference SQL returns the same rows as that SQL run in
DuckDB over the same raw tables: the small generated set and the set with
nulls, repeated rows and repeated keys."""

import pytest

from frames import assert_same_rows, duckdb_over, spark_rows
from gridlens.operators.reference_sql import available, reference_sql
from gridlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    expected = duckdb_over(path).execute(reference_sql(name)).df()
    actual = spark_rows(getattr(jobs, name)(spark, path))
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9)
