"""The ingestion job: load source data through bronze, silver and quarantine to gold.

Each run processes the data that arrived since the previous run, then stops. Every table reads from
its persisted upstream table and has its own checkpoint, so a failed run can be safely retried.

``feeds`` defines the validation rules. After they change, use ``full_refresh`` to reprocess all
source data into new tables, which are swapped in once complete. Any existing star schema is
rebuilt with them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS, Feed
from tillwatch.jobs.catalog import refresh_published_catalogs
from tillwatch.jobs.gold import refresh_gold
from tillwatch.jobs.reports import update_running_totals, table_report
from tillwatch.jobs.semantic import SemanticLayer, Silver
from tillwatch.operators.frames import union_all
from tillwatch.sources.landing import STANDARD_SOURCES, LandingSource, LandingZone
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming import quarantine
from tillwatch.streaming.bronze import (
    create_bronze_flow,
    collect_bad_records,
    load_files,
    load_raw_table,
)
from tillwatch.streaming.flow import AppendFlow
from tillwatch.streaming.run_log import RunLog
from tillwatch.streaming.silver import SilverTable


def ingest_files(
    landing: LandingZone,
    lake: Lakehouse,
    feeds: Sequence[Feed] = FEEDS,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest unprocessed files from a landing zone and return :func:`table_report`."""
    sources = {source.feed.name: source for source in STANDARD_SOURCES}

    def load_bronze(feed: Feed, target: Lakehouse, log: RunLog) -> AppendTable:
        return load_files(
            landing, sources[feed.name], create_bronze_flow(target, feed), log
        )

    return _run_ingestion(lake, feeds, load_bronze, full_refresh)


def ingest_raw_tables(
    data_dir: str,
    lake: Lakehouse,
    feeds: Sequence[Feed] = FEEDS,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest new data from the raw tables in ``data_dir`` and return :func:`table_report`."""
    return _run_ingestion(lake, feeds, partial(load_raw_table, data_dir), full_refresh)


def store_bad_records(landing: LandingZone, lake: Lakehouse) -> DataFrame:
    """Append malformed records from new files to per-source tables; return all stored so far."""

    def store_for_source(source: LandingSource) -> DataFrame:
        flow = AppendFlow.into(lake, f"bad_records.{source.feed.name}")
        return collect_bad_records(landing, source, flow).read()

    tasks = [partial(store_for_source, source) for source in STANDARD_SOURCES]
    return union_all(run_concurrently(lake.spark, tasks))


def load_silver_and_quarantine(
    lake: Lakehouse, feed: Feed, bronze: AppendTable, log: RunLog
) -> None:
    """Load a feed's new bronze rows into its silver and quarantine tables."""
    run_concurrently(
        lake.spark,
        [
            lambda: SilverTable(lake, feed).follow(bronze.stream(), log),
            lambda: quarantine.quarantine_feed(
                lake, feed, bronze.stream(sliced=True), log
            ),
        ],
    )


def _run_ingestion(
    lake: Lakehouse,
    feeds: Sequence[Feed],
    load_bronze: Callable[[Feed, Lakehouse, RunLog], AppendTable],
    full_refresh: bool,
) -> DataFrame:
    with lake.rebuilding() if full_refresh else nullcontext(lake) as target:
        log = RunLog(target)

        def ingest_feed(feed: Feed) -> None:
            load_silver_and_quarantine(
                target, feed, load_bronze(feed, target, log), log
            )

        def consolidate_and_update_totals() -> None:
            quarantine.consolidate_quarantines(target, feeds, log)
            update_running_totals(target)

        with log.running():
            run_concurrently(lake.spark, [partial(ingest_feed, feed) for feed in feeds])
            run_concurrently(
                lake.spark,
                [lambda: refresh_gold(target, log), consolidate_and_update_totals],
            )
            if full_refresh and SemanticLayer(lake).exists():
                SemanticLayer(target).build(Silver.stored_in(target))
    refresh_published_catalogs(lake)
    return table_report(lake)
