"""Streaming flows that write the per-feed and consolidated quarantine tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillwatch.feeds import Feed
from tillwatch.operators.frames import union_all
from tillwatch.plans.quarantine import build_quarantine
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.flow import AppendFlow
from tillwatch.streaming.run_log import RunLog

CONSOLIDATED_QUARANTINE = "silver.quarantine"


def quarantine_name(feed: Feed) -> str:
    """Return the name of a feed's quarantine table."""
    return f"{CONSOLIDATED_QUARANTINE}_{feed.name}"


def quarantine_feed(
    lake: Lakehouse, feed: Feed, bronze: DataFrame, log: RunLog | None = None
) -> AppendTable:
    """Append the new invalid rows of a bronze stream to the feed's quarantine table."""
    return AppendFlow.into(lake, quarantine_name(feed)).run(
        build_quarantine(bronze, feed), log
    )


def consolidate_quarantines(
    lake: Lakehouse, feeds: Iterable[Feed], log: RunLog | None = None
) -> AppendTable:
    """Append new rows from the per-feed quarantine tables to the consolidated table."""
    rejected_df = union_all(
        lake.appended(quarantine_name(feed)).stream(sliced=True) for feed in feeds
    )
    return AppendFlow.into(lake, CONSOLIDATED_QUARANTINE).run(rejected_df, log)
