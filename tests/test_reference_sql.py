"""Each query with reference SQL returns what the SQL returns, on clean and on odd tables."""

from __future__ import annotations

import pytest

from arenaflow import jobs
from arenaflow.reference_sql import reference_sql
from compare import assert_same_rows, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    result = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(SQL[name], tables_dir)
    assert result.columns == cols, f"columns differ: {result.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in result.collect()], expected, cols)
