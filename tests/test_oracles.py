"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from clicktrail.plans import duckdb_sql, queries
from tests.oracle import duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", sorted(duckdb_sql.ORACLES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_duckdb(spark, name, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    cols, got = spark_rows(getattr(queries, name)(spark, folder))
    ref_cols, expected = duckdb_rows(folder, duckdb_sql.ORACLES[name])
    assert cols == ref_cols
    ok, why = same_rows(got, expected)
    assert ok, why
