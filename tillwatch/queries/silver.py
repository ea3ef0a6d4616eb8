"""Record cleaning, validated silver tables and quarantine tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS, MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.jobs.reprocess import reprocess_transactions
from tillwatch.operators.joins import broadcast_if_fits
from tillwatch.plans.bronze import LINEAGE_COLUMNS, record_locator_columns
from tillwatch.plans.quarantine import quarantine_all, build_quarantine
from tillwatch.plans.silver import clean_records
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming.quarantine import consolidate_quarantines, quarantine_feed
from tillwatch.streaming.silver import SilverTable


def _clean_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    cleaned = clean_records(load_layers(spark, data_dir).bronze(feed), feed)
    return cleaned.select(*record_locator_columns(), *feed.columns)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw transactions: trim ids, normalize code case, and parse amount and date."""
    return _clean_feed(spark, data_dir, TRANSACTIONS)


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw merchants: trim text, normalize code case, and parse the affiliation date."""
    return _clean_feed(spark, data_dir, MERCHANTS)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw users: trim text, normalize e-mail and code case, and parse the date."""
    return _clean_feed(spark, data_dir, USERS)


def _rebuild_silver(lake: Lakehouse, data_dir: str, feed: Feed) -> DataFrame:
    table = lake.snapshot(f"silver.rebuilt_{feed.name}")
    return table.replace(load_layers(lake.spark, data_dir).silver(feed)).select(
        *feed.columns, *LINEAGE_COLUMNS
    )


def silver_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver transactions, keeping the first record per id if it passes all ten rules."""
    return _rebuild_silver(Lakehouse(spark, lake_dir), data_dir, TRANSACTIONS)


def silver_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver merchants, keeping the first record per id if it passes all seven rules."""
    return _rebuild_silver(Lakehouse(spark, lake_dir), data_dir, MERCHANTS)


def silver_users(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver users, keeping the first record per id if it passes all eight rules."""
    return _rebuild_silver(Lakehouse(spark, lake_dir), data_dir, USERS)


def _rebuild_quarantine(lake: Lakehouse, data_dir: str, feed: Feed) -> DataFrame:
    quarantined = build_quarantine(load_layers(lake.spark, data_dir).bronze(feed), feed)
    return lake.snapshot(f"silver.rebuilt_quarantine_{feed.name}").replace(quarantined)


def quarantine_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid transaction with its first rejection reason and cleaned payload."""
    return _rebuild_quarantine(Lakehouse(spark, lake_dir), data_dir, TRANSACTIONS)


def quarantine_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid merchant with its first rejection reason and cleaned payload."""
    return _rebuild_quarantine(Lakehouse(spark, lake_dir), data_dir, MERCHANTS)


def quarantine_users(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid user with its first rejection reason and cleaned payload."""
    return _rebuild_quarantine(Lakehouse(spark, lake_dir), data_dir, USERS)


def quarantine_consolidated(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream each feed's invalid records into its quarantine table, then consolidate all three."""
    lake = Lakehouse(spark, lake_dir)
    layers = load_layers(spark, data_dir)
    flows = [
        partial(quarantine_feed, lake, feed, layers.bronze_stream(feed))
        for feed in FEEDS
    ]
    run_concurrently(spark, flows)
    return consolidate_quarantines(lake, FEEDS).read()


def quarantine_unknown_merchants(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source_name: str = TRANSACTIONS.name,
    reason: str = "unknown_merchant",
) -> DataFrame:
    """Quarantine accepted transactions whose merchant is not in silver, with the given reason."""
    layers = load_layers(spark, data_dir)
    merchant_ids = broadcast_if_fits(
        layers.merchants().select("merchant_id"), MERCHANTS.possible_ids
    )
    orphans = layers.transactions().join(merchant_ids, "merchant_id", "left_anti")
    quarantined = quarantine_all(
        orphans.select(*TRANSACTIONS.columns, *LINEAGE_COLUMNS),
        source_name,
        reason,
        ["transaction_id"],
    )
    table = Lakehouse(spark, lake_dir).snapshot("silver.quarantine_unknown_merchants")
    return table.replace(quarantined).drop("processing_timestamp")


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair transactions rejected for padding or case, and merge recovered rows into silver."""
    bronze = load_layers(spark, data_dir).bronze(TRANSACTIONS)
    silver = SilverTable(Lakehouse(spark), TRANSACTIONS)
    silver.absorb(bronze, batch_id=0)
    recovered = reprocess_transactions(bronze, silver)
    return recovered.select(
        *TRANSACTIONS.columns, *record_locator_columns(), "previous_reason"
    )
