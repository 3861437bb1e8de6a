"""Every exactly-defined query against its plain-SQL statement, on two table sets:
the regular sf0.01 tables and the small tables with nulls, repeats and odd values."""

import os

import pytest

from crashlens.plans.reference_sql import CHECKED
from tests.conftest import data_dir, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    query, sql = CHECKED[name]
    result = query(spark, tables)
    ours = spark_rows(result)
    expected = duckdb_rows(tables, sql)
    assert len(ours) == len(expected)
    assert ours == expected
