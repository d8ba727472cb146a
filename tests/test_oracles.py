"""Queries whose result plain SQL can state, compared with DuckDB."""

import pytest

from helpers import assert_same_rows, run_duckdb
from touchline.plans import queries
from touchline.plans.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    expected = run_duckdb(folder, ORACLE_SQL[name])
    got = getattr(queries, name)(spark, folder)
    assert_same_rows(got, expected)
