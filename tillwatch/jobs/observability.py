"""The observability job: snapshot the event log and publish the monitoring views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.jobs.catalog import refresh_published_catalogs
from tillwatch.jobs.names import (
    QUALITY_EXPECTATIONS,
    QUARANTINE_REJECTIONS,
    RECORDS_BY_LAYER,
    SNAPSHOT,
    SNAPSHOT_TABLE,
)
from tillwatch.operators.frames import compute_table_stats
from tillwatch.plans import monitoring
from tillwatch.storage.lakehouse import Lakehouse


def snapshot_event_log(lake: Lakehouse, events_df: DataFrame) -> DataFrame:
    """Create or replace the event log snapshot, and return it."""
    return lake.snapshot(SNAPSHOT_TABLE).replace(events_df)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped temporary view, and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_views(
    events_df: DataFrame, quarantine_df: DataFrame
) -> dict[str, DataFrame]:
    """Create or replace the three monitoring views, and return them by name."""
    views = {
        RECORDS_BY_LAYER: monitoring.count_records_by_layer(events_df),
        QUARANTINE_REJECTIONS: monitoring.count_quarantine_rejections(quarantine_df),
        QUALITY_EXPECTATIONS: monitoring.extract_quality_expectations(events_df),
    }
    return {name: publish_view(name, df) for name, df in views.items()}


def publish_monitoring(
    lake: Lakehouse, events_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Publish the snapshot and the three views, and return their row counts and record totals."""
    snapshot_df = publish_view(SNAPSHOT, snapshot_event_log(lake, events_df))
    published_views = {SNAPSHOT: snapshot_df} | publish_views(
        snapshot_df, quarantine_df
    )
    refresh_published_catalogs(lake)
    sum_columns = {
        RECORDS_BY_LAYER: "processed_records",
        QUARANTINE_REJECTIONS: "rejected_records",
    }
    return compute_table_stats(published_views, sum_columns).toDF(
        "object_name", "row_count", "record_total"
    )
