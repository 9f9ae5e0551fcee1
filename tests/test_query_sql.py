"""Every settlement query equals its plain-SQL statement, run in DuckDB, on the small tables."""

import pytest

from frames import diff_rows, duckdb_rows, spark_rows
from gridledger import jobs
from gridledger.operators.query_sql import QUERY_SQL


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_query_sql(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    columns, expected = duckdb_rows(small, QUERY_SQL[name])
    assert df.columns == columns
    assert diff_rows(spark_rows(df), expected) == []
