"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows_equal, run_reference_sql
from tillwatch.queries import all_queries, sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_reference_sql(name, data_dir)
    assert expected, "the data should give the query something to return"
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
