"""Flows that ingest source data into the bronze and bad-records tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tillwatch.feeds import Feed
from tillwatch.operators.frames import create_empty_df
from tillwatch.plans.bronze import bronze_rows
from tillwatch.sources.landing import (
    BAD_HEADER_SCHEMA,
    BAD_RECORD_SCHEMA,
    LandingSource,
    LandingZone,
)
from tillwatch.sources.tables import SCHEMAS, stream_raw
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.flow import AppendFlow
from tillwatch.streaming.run_log import RunLog


def create_bronze_flow(lake: Lakehouse, feed: Feed) -> AppendFlow:
    """Create the flow that writes to a feed's bronze table."""
    return AppendFlow.into(lake, f"bronze.{feed.name}")


def load_files(
    landing: LandingZone,
    source: LandingSource,
    flow: AppendFlow,
    log: RunLog | None = None,
) -> AppendTable:
    """Append the records from a source's unprocessed files to the flow's bronze table."""
    feed = source.feed
    schema = bronze_rows(
        create_empty_df(landing.spark, SCHEMAS[f"raw_{feed.name}"]), feed
    ).schema
    return flow.run_through(
        landing.stream(source),
        lambda batch_df: bronze_rows(landing.records(source, batch_df), feed),
        schema,
        log,
    )


def load_raw_table(
    data_dir: str, feed: Feed, lake: Lakehouse, log: RunLog | None = None
) -> AppendTable:
    """Append unprocessed rows from the raw table in ``data_dir`` to the feed's bronze table."""
    raw_stream = stream_raw(lake.spark, data_dir, feed, sliced=True)
    return create_bronze_flow(lake, feed).run(bronze_rows(raw_stream, feed), log)


def collect_bad_records(
    landing: LandingZone, source: LandingSource, flow: AppendFlow
) -> AppendTable:
    """Append malformed records from a source's unprocessed files to the flow's table."""
    return flow.run_through(
        landing.stream(source),
        lambda batch_df: landing.bad_records(source, batch_df),
        StructType.fromDDL(BAD_RECORD_SCHEMA),
    )


def collect_bad_headers(
    landing: LandingZone, source: LandingSource, flow: AppendFlow
) -> AppendTable:
    """Record which of a delimited source's unprocessed files have an unexpected header."""
    return flow.run_through(
        landing.stream(source),
        lambda batch_df: landing.bad_headers(source, batch_df),
        StructType.fromDDL(BAD_HEADER_SCHEMA),
    )
