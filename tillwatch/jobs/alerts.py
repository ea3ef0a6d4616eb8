"""The alert job: update the analyst-facing alert tables to reflect silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import MERCHANTS, TRANSACTIONS
from tillwatch.jobs.catalog import refresh_published_catalogs
from tillwatch.operators.frames import compute_table_stats
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming import alerts
from tillwatch.streaming.bronze import create_bronze_flow
from tillwatch.streaming.latest_state import LATEST_TRANSACTIONS, upsert_latest
from tillwatch.streaming.silver import SilverTable


def has_alert_job_run(lake: Lakehouse) -> bool:
    """Return whether the alert job has run on the lakehouse's current tables."""
    return lake.checkpoint(alerts.LIVE_ANOMALIES).exists()


def update_alerts(lake: Lakehouse) -> DataFrame:
    """Process the data ingested since the last call and return each table's row count."""
    silver = SilverTable(lake, TRANSACTIONS)
    merchants_df = SilverTable(lake, MERCHANTS).read()
    bronze = create_bronze_flow(lake, TRANSACTIONS).table
    has_full_history = (
        bronze.is_streamable() and lake.appended(silver.name).is_streamable()
    )
    if not (has_full_history or has_alert_job_run(lake)):
        raise RuntimeError(
            "Alerts cannot start once compacted batches are deleted; refresh fully"
        )
    flows = {
        alerts.LIVE_ANOMALIES: lambda: alerts.track_anomalies(
            lake, silver, merchants_df
        ),
        alerts.WATCHLIST_ALERTS: lambda: alerts.raise_watchlist_alerts(
            lake, silver, merchants_df
        ),
        alerts.REVERSAL_PAIRS: lambda: alerts.pair_reversals(lake, silver),
        LATEST_TRANSACTIONS: lambda: upsert_latest(lake, bronze.stream(sliced=True)),
    }
    tables = run_concurrently(lake.spark, flows.values())
    refresh_published_catalogs(lake)
    stats_df = compute_table_stats(
        {name: table.read() for name, table in zip(flows, tables)}
    )
    return stats_df.selectExpr("name AS table_name", "row_count")
