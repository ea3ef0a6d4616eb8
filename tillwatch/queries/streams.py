"""Streaming queries over the raw tables in a data directory.

Each query processes all available data, stops, and returns its output table. When called again
with the same ``lake_dir``, it resumes and processes only the files added since the last run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS, TRANSACTIONS, Feed
from tillwatch.jobs.ingestion import load_silver_and_quarantine
from tillwatch.plans.bronze import LINEAGE_COLUMNS, record_locator_columns
from tillwatch.plans.gold import TIMESTAMP_COLUMN
from tillwatch.plans.monitoring import aggregate_feed_flows
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming import alerts
from tillwatch.streaming.bronze import load_raw_table
from tillwatch.streaming.latest_state import upsert_latest
from tillwatch.streaming.recent_dedup import deduplicate_recent
from tillwatch.streaming.run_log import RunLog
from tillwatch.streaming.silver import SilverTable


def _refresh_silver(lake: Lakehouse, data_dir: str) -> SilverTable:
    bronze_df = load_layers(lake.spark, data_dir).bronze_stream(TRANSACTIONS)
    return SilverTable(lake, TRANSACTIONS).follow(bronze_df)


def stream_silver_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load silver transactions, dropping duplicates however late they arrive."""
    silver_table = _refresh_silver(Lakehouse(spark, lake_dir), data_dir)
    return silver_table.read().select(*TRANSACTIONS.columns, *LINEAGE_COLUMNS)


def stream_dedup_bounded_state(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    memory_days: int = 7,
) -> DataFrame:
    """Deduplicate transactions, retaining each ID in state for only ``memory_days`` days."""
    bronze_df = load_layers(spark, data_dir).bronze_stream(TRANSACTIONS)
    table = deduplicate_recent(
        Lakehouse(spark, lake_dir), TRANSACTIONS, bronze_df, memory_days
    )
    return table.read().select(
        *record_locator_columns(), "landed_at", *TRANSACTIONS.columns
    )


def stream_flow_events(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the three feeds with event logging and aggregate the log by flow and landing date."""
    lake = Lakehouse(spark, lake_dir)
    run_log = RunLog(lake, by_landing_day=True)

    def ingest(feed: Feed) -> None:
        load_silver_and_quarantine(
            lake, feed, load_raw_table(data_dir, feed, lake, run_log), run_log
        )

    run_concurrently(spark, [partial(ingest, feed) for feed in FEEDS])
    return aggregate_feed_flows(run_log.table.read())


def stream_anomaly_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert anomaly candidates as transactions arrive, without rebuilding the gold layer."""
    lake = Lakehouse(spark, lake_dir)
    merchants_df = load_layers(spark, data_dir).merchants()
    candidates_table = alerts.track_anomalies(
        lake, _refresh_silver(lake, data_dir), merchants_df
    )
    return candidates_table.read().drop(TIMESTAMP_COLUMN)


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Alert on approved transactions at suspended, inactive or high-risk merchants."""
    lake = Lakehouse(spark, lake_dir)
    merchants_df = load_layers(spark, data_dir).merchants()
    return alerts.raise_watchlist_alerts(
        lake, _refresh_silver(lake, data_dir), merchants_df
    ).read()


def stream_reversal_pairs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match reversals to payments that land within 30 days of them, in either arrival order."""
    lake = Lakehouse(spark, lake_dir)
    return alerts.pair_reversals(lake, _refresh_silver(lake, data_dir)).read()


def transactions_latest_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each transaction to apply settlements and corrections."""
    bronze_df = load_layers(spark, data_dir).bronze_stream(TRANSACTIONS)
    latest_df = upsert_latest(Lakehouse(spark, lake_dir), bronze_df).read()
    last_landed_at = col("last_arrival.landed_at").alias("last_landed_at")
    return latest_df.select(
        *TRANSACTIONS.columns, "first_status", "valid_arrivals", last_landed_at
    )
