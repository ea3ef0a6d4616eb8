"""Test the physical plan properties required to handle large and skewed data."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest

from tests.support.faults import settings
from tillwatch.feeds import MERCHANTS, TRANSACTIONS
from tillwatch.operators.joins import broadcast_if_fits, prefilter_by_keys
from tillwatch.plans import gold, star
from tillwatch.plans.quarantine import build_quarantine, recover_transactions
from tillwatch.plans.silver import with_attributes
from tillwatch.queries import (
    access,
    all_queries,
    audits,
    investigations,
    monitoring,
    streams,
)
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.silver import SilverTable

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__
    in [module.__name__ for module in (access, audits, investigations, monitoring)]
}


@pytest.fixture(autouse=True)
def no_table_counts_as_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    layers = load_layers(spark, odd_dir)
    return materialize(layers.transactions()), materialize(layers.merchants())


def _get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _count_shuffles(df) -> int:
    return _get_query_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_global_sorts(spark, odd_dir, name):
    plan = _get_query_plan(REPORTS[name](spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|rangepartitioning", plan)
    for single_partition_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate" in single_partition_input


def test_silver_deduplicates_before_its_only_shuffle(spark, odd_dir):
    _, before_shuffle = _get_query_plan(
        load_layers(spark, odd_dir).transactions()
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "sha2" not in before_shuffle


def _assert_deduplicated_before_any_shuffle(df) -> None:
    plan_above_scan = _get_query_plan(df).split("FileScan")[0]
    assert re.search("WindowGroupLimit.*Partial", plan_above_scan.split("Exchange")[-1])


def test_incremental_batch_is_deduplicated_before_history_lookup(spark, odd_dir, lake):
    bronze_df = load_layers(spark, odd_dir).bronze(TRANSACTIONS)
    silver_table = SilverTable(lake, TRANSACTIONS)
    silver_table.absorb(bronze_df, 0)
    append = AppendTable.append_diverting
    with patch.object(
        AppendTable, "append_diverting", autospec=True, side_effect=append
    ) as spy:
        silver_table.absorb(bronze_df, 1)
    _assert_deduplicated_before_any_shuffle(spy.call_args.args[1])


def test_bounded_state_deduplication_shuffles_records_once(spark, odd_dir):
    with patch.object(
        AppendTable, "append", autospec=True, side_effect=AppendTable.append
    ) as spy:
        streams.stream_dedup_bounded_state(spark, odd_dir)
    plan_above_scan = _get_query_plan(spy.call_args.args[1]).split("Scan ExistingRDD")[
        0
    ]
    _, before_shuffle = plan_above_scan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_recovered_rows_are_deduplicated_before_silver_lookup(spark, odd_dir, stored):
    bronze_df = load_layers(spark, odd_dir).bronze(TRANSACTIONS)
    _assert_deduplicated_before_any_shuffle(recover_transactions(bronze_df, stored[0]))


def test_quarantine_requires_no_shuffle(spark, odd_dir):
    bronze_df = load_layers(spark, odd_dir).bronze(TRANSACTIONS)
    assert _count_shuffles(build_quarantine(bronze_df, TRANSACTIONS)) == 0


def test_kpis_are_aggregated_before_names_are_joined(stored):
    plan = _get_query_plan(gold.risk_kpis(*stored))
    assert plan.index("Join") < plan.index("partial_sum")
    assert not re.search("transaction_id|reference_id|_record_hash", plan)


def test_joining_bounded_attributes_avoids_fact_shuffle(stored):
    transactions_df, merchants_df = stored
    assert (
        _count_shuffles(
            star.compute_daily_reversal_rate(
                star.fact_measures(transactions_df), merchants_df
            )
        )
        == 1
    )


def test_no_broadcast_when_size_bound_is_missing_or_too_large(stored):
    transactions_df, merchants_df = stored
    enriched_df = with_attributes(
        transactions_df, merchants_df, MERCHANTS, "merchant_name"
    )
    assert "Broadcast" not in _get_query_plan(enriched_df)
    for max_rows in (None, 10**9):
        ids_df = broadcast_if_fits(merchants_df.select("merchant_id"), max_rows)
        assert "Broadcast" not in _get_query_plan(
            transactions_df.join(ids_df, "merchant_id")
        )


def test_prefilter_by_keys_shuffles_only_the_filter(stored):
    assert _count_shuffles(prefilter_by_keys(*stored, ["merchant_id"])) == 1


def test_event_type_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = _get_query_plan(monitoring.obs_records_by_layer(spark, odd_dir))
    assert "EqualTo(event_type,flow_progress)" in plan
    assert "message" not in plan
