"""Refreshes, merges and reprocessing produce the same tables as a full rebuild."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support.compare import assert_rows_equal, run_reference_sql, collect_rows
from tests.support.faults import crash_at, settings
from tests.support.records import (
    append_rows,
    create_bronze_df,
    make_raw_rows,
    merchant,
    read_raw_tables,
    create_silver_df,
    split_at_cutoff,
    transaction,
    transaction_id,
)
from tillwatch.feeds import FEEDS, TRANSACTIONS
from tillwatch.jobs.gold import publish_kpi_changes, refresh_gold, write_gold_table
from tillwatch.jobs.ingestion import ingest_raw_tables
from tillwatch.jobs.names import (
    AGGREGATES,
    ALL_OBJECTS,
    CORE_OBJECTS,
    FACT,
    GOLD_TABLES,
    RISK_KPIS,
)
from tillwatch.jobs.reports import table_report
from tillwatch.jobs.reprocess import reprocess_transactions
from tillwatch.jobs.semantic import SemanticLayer, Silver
from tillwatch.plans import gold, star
from tillwatch.plans.gold import KPI_GRAIN
from tillwatch.plans.silver import build_silver
from tillwatch.queries.gold import (
    gold_incremental_catch_up,
    gold_kpi_change_feed,
    gold_risk_kpis,
)
from tillwatch.queries.silver import quarantine_reprocess
from tillwatch.queries.star import fact_incremental_refresh, semantic_layer_refresh
from tillwatch.streaming.silver import SilverTable

CUTOFF = datetime(2025, 3, 1)


def _query_before_and_after_cutoff(
    query_name: str, data_dir: str, key_columns: tuple[str, ...]
) -> list[dict]:
    """Return a reference query's rows indexed by key, as of the cutoff and over all data."""
    all_data = read_raw_tables(data_dir)
    return [
        {
            tuple(row[column] for column in key_columns): row
            for row in run_reference_sql(query_name, **tables)
        }
        for tables in (split_at_cutoff(all_data, CUTOFF)[0], all_data)
    ]


def _build_silver(spark, raw: dict[str, list[dict]]) -> Silver:
    return Silver(
        *[
            build_silver(create_bronze_df(spark, f, raw[f"raw_{f.name}"]), f)
            for f in FEEDS
        ]
    )


def test_refresh_reports_previous_and_current_row_counts(spark, data_dir):
    old, new = _query_before_and_after_cutoff(
        "semantic_layer_create", data_dir, ("object_name",)
    )
    expected = [new[key] | {"previous_row_count": old[key]["row_count"]} for key in new]
    with patch.object(
        star, "fact_transactions", wraps=star.fact_transactions
    ) as fact_spy:
        assert_rows_equal(semantic_layer_refresh(spark, data_dir), expected)
    assert fact_spy.call_count == 1


def test_refresh_replaces_only_completed_objects(spark, odd_dir, lake):
    all_data = read_raw_tables(odd_dir)
    early, _ = split_at_cutoff(all_data, CUTOFF)
    layer = SemanticLayer(lake)
    silver = _build_silver(spark, all_data)

    def assert_matches_reference(object_names, raw):
        for name in object_names:
            assert_rows_equal(layer.read(name), run_reference_sql(name, **raw))

    with pytest.raises(FileNotFoundError):
        layer.refresh(silver)
    layer.create(_build_silver(spark, early))

    with crash_at("fact_transactions/v00000001", after_publishing=False):
        layer.refresh(silver)
    assert_matches_reference(["fact_transactions", *AGGREGATES], early)

    layer.refresh(silver, CORE_OBJECTS)
    assert_matches_reference(CORE_OBJECTS, all_data)
    assert_matches_reference(AGGREGATES, early)

    assert layer.refresh(silver).filter("refresh_timestamp IS NOT NULL").count() == len(
        ALL_OBJECTS
    )
    assert_matches_reference(ALL_OBJECTS, all_data)
    assert all(star.STAMP in layer.table(name).read().columns for name in ALL_OBJECTS)


def test_refresh_from_stored_silver_merges_each_batch_exactly_once(
    spark, odd_dir, lake
):
    def ingest_batch(batch_id, raw):
        for feed in FEEDS:
            bronze_df = create_bronze_df(spark, feed, raw[f"raw_{feed.name}"])
            SilverTable(lake, feed).absorb(bronze_df, batch_id)
        return Silver.stored_in(lake)

    early, late = split_at_cutoff(read_raw_tables(odd_dir), CUTOFF)
    layer = SemanticLayer(lake)
    layer.create(ingest_batch(0, early))
    silver = ingest_batch(1, late)
    with patch.object(
        star, "fact_transactions", side_effect=AssertionError("rebuilt the fact")
    ):
        with crash_at("fact_transactions/v00000001", after_publishing=True):
            layer.refresh(silver)
        layer.refresh(silver)
    for name in ALL_OBJECTS:
        assert_rows_equal(layer.read(name), run_reference_sql(name, odd_dir))


def test_fact_merge_returns_inserted_and_updated_rows(spark, data_dir):
    old, new = _query_before_and_after_cutoff(
        "fact_transactions", data_dir, star.FACT_GRAIN
    )
    expected = [
        row | {"change_type": "update" if key in old else "insert"}
        for key, row in new.items()
        if row != old.get(key)
    ]
    assert {row["change_type"] for row in expected} == {"insert", "update"}
    assert_rows_equal(fact_incremental_refresh(spark, data_dir), expected)


def test_fact_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, lake):
    existing = [transaction(1), transaction(2, transaction_date="2024-06-30")]
    late = [
        transaction(3, amount="2000"),
        transaction(4, transaction_date="1999-01-01"),
    ]
    increment_df = create_silver_df(spark, TRANSACTIONS, late)
    layer = SemanticLayer(lake)
    layer.store(
        FACT,
        star.fact_transactions(create_silver_df(spark, TRANSACTIONS, existing)),
        ["stored"],
    )
    before = layer.table(FACT).partitions()

    with crash_at("fact_transactions/v00000001", after_publishing=False):
        layer.merge_into_fact(increment_df, ["late"])
    assert layer.merge_into_fact(increment_df, ["late"]).count() == 2
    assert layer.merge_into_fact(increment_df, ["late"]).isEmpty()
    with pytest.raises(ValueError, match="already holds"):
        layer.merge_into_fact(increment_df, ["late", "later"])

    all_rows = make_raw_rows(existing + late)
    expected = run_reference_sql(
        "fact_transactions", raw_transactions=all_rows, raw_merchants=[]
    )
    assert_rows_equal(layer.read(FACT), expected)
    after = layer.table(FACT).partitions()
    assert [name for name in after if after[name] == before.get(name)] == [
        "part=20240630"
    ]


def test_fact_partitions_have_few_files_regardless_of_task_count(spark, lake):
    def make_transactions(first_user: int, days: range):
        day_user_pairs = [
            (day, f"USR-{n:06d}")
            for day in days
            for n in range(first_user, first_user + 40)
        ]
        records = [
            transaction(i, user_id=user_id, transaction_date=f"2025-01-0{day}")
            for i, (day, user_id) in enumerate(day_user_pairs, first_user * 100)
        ]
        return create_silver_df(spark, TRANSACTIONS, records)

    layer = SemanticLayer(lake)
    fact = layer.table(FACT)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        layer.store(
            FACT, star.fact_transactions(make_transactions(0, range(1, 5))), ["first"]
        )
        layer.merge_into_fact(make_transactions(20, range(4, 6)), ["second"])
    assert [
        (folder[:9], len((fact.location / folder).file_sizes(".parquet")))
        for folder in fact.folders()
    ] == [
        *[("v00000000", 1)] * 3,
        ("v00000001", 2),
        ("v00000001", 1),
    ]


def test_incremental_refresh_skips_old_transactions_and_unaffected_rows(
    spark, lake, tmp_path
):
    overrides = {
        "merchant_id": "MCH-00002",
        "user_id": "USR-000002",
        "transaction_date": "2024-06-30",
    }
    old = make_raw_rows([transaction(1), transaction(2, **overrides)])
    new = make_raw_rows([transaction(3), transaction(4, channel="pos")], "2025-02-01")
    raw = {
        "raw_transactions": old,
        "raw_users": [],
        "raw_merchants": make_raw_rows([merchant(2)]),
    }
    ingest_raw_tables(append_rows(tmp_path / "inbox", **raw), lake)
    layer = SemanticLayer(lake)
    layer.build(Silver.stored_in(lake))
    SilverTable(lake, TRANSACTIONS).absorb(
        create_bronze_df(spark, TRANSACTIONS, new), 1
    )

    # Corrupt the old files so that any attempt to read them fails.
    for folder in ("silver/transactions/batch-00000000", "bronze"):
        for file in (Path(lake.root.path) / folder).rglob("part-*.parquet"):
            file.write_bytes(b"spoiled")
    with patch.object(gold, "risk_kpis", wraps=gold.risk_kpis) as risk_kpis_spy:
        refresh_gold(lake)
    with patch.object(
        star, "merchant_days", wraps=star.merchant_days
    ) as merchant_days_spy:
        layer.refresh(Silver.stored_in(lake)).collect()

    assert risk_kpis_spy.call_args.args[2].select("merchant_id").collect() == [
        ("MCH-00001",)
    ]
    assert all(
        "part=20250101" in file
        for file in merchant_days_spy.call_args.args[0].inputFiles()
    )
    assert table_report(lake).filter("table_name = 'silver_transactions'").first()[
        2:
    ] == (4, 40)
    raw["raw_transactions"] = old + new
    for name in ALL_OBJECTS:
        assert_rows_equal(layer.read(name), run_reference_sql(name, **raw))
    assert (
        lake.snapshot(RISK_KPIS).read().select(gold.TIMESTAMP_COLUMN).distinct().count()
        == 2
    )

    versions = {name: table.versions() for name, table in lake.tables(["gold"]).items()}
    refresh_gold(lake)
    layer.refresh(Silver.stored_in(lake))
    assert {
        name: table.versions() for name, table in lake.tables(["gold"]).items()
    } == versions


def test_incremental_refresh_returns_changes_for_each_gold_table(spark, data_dir):
    changes_df = gold_incremental_catch_up(spark, data_dir)
    expected = []
    for table, grain in zip(
        GOLD_TABLES, (KPI_GRAIN, gold.DAILY_GRAIN, KPI_GRAIN, gold.USER_GRAIN)
    ):
        name = table.replace(".", "_")
        old, new = _query_before_and_after_cutoff(name, data_dir, grain)
        for key, row in (old | new).items():
            change_type = (
                "insert" if key not in old else "update" if key in new else "delete"
            )
            if old.get(key) != new.get(key):
                change_row = row | {"table_name": name, "change_type": change_type}
                expected.append(
                    {column: change_row.get(column) for column in changes_df.columns}
                )
    assert_rows_equal(changes_df, expected)


def test_kpi_change_feed_emits_inserts_and_update_pre_and_post_images(spark, data_dir):
    old, new = _query_before_and_after_cutoff("gold_risk_kpis", data_dir, KPI_GRAIN)
    expected = [
        row | {"change_type": "insert"} for key, row in new.items() if key not in old
    ]
    for key, row in old.items():
        if row != new[key]:
            expected.append(row | {"change_type": "update_preimage"})
            expected.append(new[key] | {"change_type": "update_postimage"})
    assert_rows_equal(gold_kpi_change_feed(spark, data_dir), expected)


def test_kpi_change_feed_ignores_timestamp_only_changes(spark, odd_dir, lake):
    kpis_df = gold_risk_kpis(spark, odd_dir, lake.root.path)
    assert publish_kpi_changes(lake).count() == kpis_df.count()
    write_gold_table(lake, RISK_KPIS, kpis_df)
    assert publish_kpi_changes(lake).isEmpty()


def test_reprocessing_recovers_quarantined_rows_valid_after_normalization(
    spark, data_dir
):
    def get_source_key(row):
        return row["source_file"], row["record_no"]

    def normalize(row):
        id_columns = ("transaction_id", "user_id", "merchant_id")
        trimmed = {
            name: (row[name] or "").strip(" \t ")
            for name in (*id_columns, "transaction_date")
        }
        return row | trimmed | {name: trimmed[name].upper() for name in id_columns}

    quarantined = {
        get_source_key(row): row
        for row in run_reference_sql("quarantine_transactions", data_dir)
    }
    existing_ids = {
        row["transaction_id"]
        for row in run_reference_sql("silver_transactions", data_dir)
    }
    raw = read_raw_tables(data_dir)["raw_transactions"]
    normalized_rows = [
        normalize(row) for row in raw if get_source_key(row) in quarantined
    ]
    expected = {}
    checked_rows = run_reference_sql(
        "checked_transactions", raw_transactions=normalized_rows
    )
    for row in sorted(checked_rows, key=lambda row: row["arrival_no"], reverse=True):
        if (
            row["rejection_reason"] is None
            and row["transaction_id"] not in existing_ids
        ):
            recovered = {
                name: row[name]
                for name in (*TRANSACTIONS.columns, "source_file", "record_no")
            }
            reason = quarantined[get_source_key(row)]["rejection_reason"]
            expected[row["transaction_id"]] = recovered | {"previous_reason": reason}
    assert expected
    assert_rows_equal(quarantine_reprocess(spark, data_dir), list(expected.values()))


def test_recovered_rows_are_appended_once_and_later_duplicates_are_dropped(spark, lake):
    malformed = transaction(2, transaction_id=f"\t{transaction_id(2).lower()}")
    bronze_df = create_bronze_df(
        spark, TRANSACTIONS, make_raw_rows([transaction(1), malformed])
    )
    silver = SilverTable(lake, TRANSACTIONS)
    initial_rows = collect_rows(silver.absorb(bronze_df, 0))

    assert reprocess_transactions(bronze_df, silver).count() == 1
    assert reprocess_transactions(bronze_df, silver).isEmpty()
    duplicate_df = create_bronze_df(
        spark, TRANSACTIONS, make_raw_rows([transaction(2)], "2025-06-01")
    )
    assert silver.absorb(duplicate_df, 1).isEmpty()

    first, second = collect_rows(silver.read().orderBy("transaction_id"))
    assert [first] == initial_rows
    assert second["transaction_id"] == transaction_id(2)
