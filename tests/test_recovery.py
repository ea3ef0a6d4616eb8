"""Test that results stay correct when completed stages lose their output, as on executor loss."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows_equal, run_reference_sql, collect_rows
from tests.support.faults import losing_shuffles
from tillwatch.queries import all_queries


@pytest.mark.parametrize(
    "name", ["gold_risk_kpis", "linked_user_groups", "stream_silver_transactions"]
)
def test_query_recovers_from_lost_shuffle_output(spark, odd_dir, name):
    with losing_shuffles(spark):
        result = collect_rows(all_queries()[name](spark, odd_dir))
    assert_rows_equal(result, run_reference_sql(name, odd_dir))
