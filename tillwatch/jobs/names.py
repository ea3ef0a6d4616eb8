"""Lakehouse table and view names, grouped by the job that maintains them."""

from __future__ import annotations

from tillwatch.feeds import FEEDS
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE, quarantine_name

APPENDED_TABLES = (
    *(f"{layer}.{feed.name}" for layer in ("bronze", "silver") for feed in FEEDS),
    *map(quarantine_name, FEEDS),
    CONSOLIDATED_QUARANTINE,
)

RISK_KPIS = "gold.risk_kpis"
DAILY_REVERSAL_RATE = "gold.daily_reversal_rate"
MERCHANT_ANOMALIES = "gold.merchant_anomalies"
USER_CHANNEL_SUMMARY = "gold.user_channel_summary"
GOLD_TABLES = (RISK_KPIS, DAILY_REVERSAL_RATE, MERCHANT_ANOMALIES, USER_CHANNEL_SUMMARY)

DIMENSIONS = ("dim_merchant", "dim_user", "dim_channel", "dim_date")
FACT = "fact_transactions"
AGGREGATES = ("mv_risk_by_merchant_channel", "mv_daily_reversal_rate")
CORE_OBJECTS = (*DIMENSIONS, FACT)
ALL_OBJECTS = (*CORE_OBJECTS, *AGGREGATES)

SNAPSHOT = "event_log_snapshot"
SNAPSHOT_TABLE = f"observability.{SNAPSHOT}"
RECORDS_BY_LAYER = "obs_records_by_layer"
QUARANTINE_REJECTIONS = "obs_quarantine_rejections"
QUALITY_EXPECTATIONS = "obs_quality_expectations"
MONITORING_VIEWS = (RECORDS_BY_LAYER, QUARANTINE_REJECTIONS, QUALITY_EXPECTATIONS)

# All tables and views that the ingestion, semantic and observability jobs expose to consumers.
SERVED_OBJECTS = (
    *APPENDED_TABLES,
    *GOLD_TABLES,
    *(f"gold.{name}" for name in ALL_OBJECTS),
    *(f"observability.{name}" for name in (SNAPSHOT, *MONITORING_VIEWS)),
)


def object_name(name: str) -> str:
    """Map ``layer.table`` to its name in reports and catalogs, which is unique across layers."""
    layer, _, table = name.partition(".")
    if name == CONSOLIDATED_QUARANTINE:
        return "quarantine_consolidated"
    omit_layer_prefix = (
        table in ALL_OBJECTS
        or table.startswith("quarantine")
        or layer == "observability"
    )
    return table if omit_layer_prefix else f"{layer}_{table}"
