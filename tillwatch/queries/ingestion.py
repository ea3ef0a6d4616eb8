"""Ingestion from a data directory's archived landing files or raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tillwatch import vocabulary as words
from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import TRANSACTIONS, feeds_with_allowed_codes
from tillwatch.jobs.ingestion import ingest_files, ingest_raw_tables, store_bad_records
from tillwatch.jobs.listed_ingestion import ingest_listed_sources
from tillwatch.jobs.setup import STANDARD_SOURCE_LIST, set_up_landing
from tillwatch.operators.frames import union_all
from tillwatch.plans.bronze import LINEAGE_COLUMNS
from tillwatch.queries.inputs import Replay
from tillwatch.sources import landing, source_lists
from tillwatch.sources.formats import JSON_DOCUMENTS, JSON_LINES
from tillwatch.sources.landing import LandingSource, LandingZone
from tillwatch.sources.tables import read_table
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming.bronze import (
    create_bronze_flow,
    collect_bad_headers,
    load_files,
    load_raw_table,
)
from tillwatch.streaming.flow import AppendFlow


def _landing_zone(lake: Lakehouse) -> LandingZone:
    return LandingZone(lake.spark, (lake.root / "landing").path)


def _restore_landing_zone(
    lake: Lakehouse, data_dir: str, source: LandingSource | None = None
) -> LandingZone:
    """Restore archived files to the landing zone, for one source or for all by default."""
    zone = _landing_zone(lake)
    archive = read_table(lake.spark, data_dir, "landing_files")
    if source is not None:
        archive = archive.filter(col("source_file").startswith(f"{source.folder}/"))
    zone.restore(archive)
    return zone


def _ingest_files_to_bronze(
    lake: Lakehouse, data_dir: str, source: LandingSource
) -> DataFrame:
    zone = _restore_landing_zone(lake, data_dir, source)
    bronze = load_files(zone, source, create_bronze_flow(lake, source.feed))
    return bronze.read().select(*source.feed.columns, *LINEAGE_COLUMNS)


def bronze_transactions_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest transaction CSV files into bronze as strings, with audit columns."""
    return _ingest_files_to_bronze(
        Lakehouse(spark, lake_dir), data_dir, landing.TRANSACTION_FILES
    )


def bronze_users_delimited(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest pipe-delimited user files into bronze."""
    return _ingest_files_to_bronze(
        Lakehouse(spark, lake_dir), data_dir, landing.USER_FILES
    )


def bronze_merchants_json(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest merchant JSON documents (``.json``) into bronze."""
    source = replace(landing.MERCHANT_FILES, file_format=JSON_DOCUMENTS)
    return _ingest_files_to_bronze(Lakehouse(spark, lake_dir), data_dir, source)


def bronze_merchants_json_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest merchant JSON Lines files (``.jsonl``) into bronze."""
    source = replace(landing.MERCHANT_FILES, file_format=JSON_LINES)
    return _ingest_files_to_bronze(Lakehouse(spark, lake_dir), data_dir, source)


def bronze_transactions_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the raw transactions into bronze, tagged with their source, file and hash."""
    bronze = load_raw_table(data_dir, TRANSACTIONS, Lakehouse(spark, lake_dir))
    return bronze.read().select(*TRANSACTIONS.columns, *LINEAGE_COLUMNS, "record_no")


def landing_bad_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the malformed lines and documents that ingestion tolerates to one table per source."""
    lake = Lakehouse(spark, lake_dir)
    return store_bad_records(_restore_landing_zone(lake, data_dir), lake)


def landing_header_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find the delimited files whose header shows that fields were read into the wrong columns."""
    lake = Lakehouse(spark, lake_dir)
    zone = _restore_landing_zone(lake, data_dir)

    def audit_headers(source: LandingSource) -> DataFrame:
        flow = AppendFlow.into(lake, f"bad_records.{source.feed.name}_headers")
        return collect_bad_headers(zone, source, flow).read()

    delimited_sources = (landing.TRANSACTION_FILES, landing.USER_FILES)
    return union_all(
        run_concurrently(
            spark, [partial(audit_headers, source) for source in delimited_sources]
        )
    )


def source_config_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each source list to a JSON file, then read it back and validate it."""
    metadata = _landing_zone(Lakehouse(spark, lake_dir)).metadata
    source_lists.store_source_lists(
        read_table(spark, data_dir, "source_configs"), metadata
    )
    return source_lists.validate_source_lists(source_lists.read_source_lists(metadata))


def config_driven_ingestion(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    config_name: str = "prod",
) -> DataFrame:
    """Ingest each active source in a source list into its bronze table and return row counts."""
    lake = Lakehouse(spark, lake_dir)
    metadata = _landing_zone(lake).metadata
    source_lists.store_source_lists(
        read_table(spark, data_dir, "source_configs"), metadata
    )
    entries = source_lists.load_active_entries(metadata, config_name)
    return ingest_listed_sources(_restore_landing_zone(lake, data_dir), lake, entries)


def landing_zone_setup_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run landing zone setup and source list ingestion twice, then count bronze rows per file."""
    lake = Lakehouse(spark, lake_dir)
    zone = LandingZone(spark, landing_dir)
    archive = read_table(spark, data_dir, "landing_files")
    files_by_feed = {
        source.feed.name: archive.filter(
            col("source_file").startswith(f"{source.folder}/")
        )
        for source in landing.STANDARD_SOURCES
    }
    set_up_landing(zone)
    zone.restore(union_all(files_by_feed.values()))
    for _ in range(2):
        entries = source_lists.load_active_entries(zone.metadata, STANDARD_SOURCE_LIST)
        ingest_listed_sources(zone, lake, entries)
        set_up_landing(zone)

    def summarize_files(entry: source_lists.SourceEntry) -> DataFrame:
        name = entry.source.feed.name
        bronze = lake.appended(f"bronze.{entry.target_table}").read()
        row_counts = bronze.groupBy(col("_source_file").alias("source_file")).count()
        files = files_by_feed[name].selectExpr(
            "source_file", "bigint(octet_length(file_text)) size_bytes"
        )
        return files.join(row_counts, "source_file", "left").select(
            "source_file",
            lit(name).alias("source_name"),
            lit(entry.target_table).alias("target_table"),
            "size_bytes",
            zeroifnull("count").alias("bronze_rows"),
        )

    return union_all(map(summarize_files, entries))


def landing_to_gold_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the ingestion job end to end on the landing files and report on its 14 tables."""
    lake = Lakehouse(spark, lake_dir)
    return ingest_files(_restore_landing_zone(lake, data_dir), lake)


def incremental_run_with_restart(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Replay the raw tables through three runs of the ingestion job, reporting after each.

    The first run processes rows that landed before the cutoff and the second processes the rest.
    The third has no new input and shows that a restart neither drops nor duplicates rows.
    """
    replay = Replay(spark, data_dir)
    return _numbered(
        [
            ingest_raw_tables(replay.deliver(cutoff), replay.lake),
            ingest_raw_tables(replay.deliver(), replay.lake),
            ingest_raw_tables(replay.inbox, replay.lake),
        ]
    )


def full_refresh_after_rule_change(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Report on a run with legacy rules, a full refresh with current rules and an incremental run.

    The legacy rules allow BR and BRL instead of AR and ARS. The first two runs process rows that
    landed before the cutoff, and the third adds the remaining rows to the refreshed tables.
    """
    legacy_feeds = feeds_with_allowed_codes(
        currency=["BRL" if code == "ARS" else code for code in words.CURRENCIES],
        country=["BR" if code == "AR" else code for code in words.COUNTRIES],
    )
    replay = Replay(spark, data_dir)
    return _numbered(
        [
            ingest_raw_tables(replay.deliver(cutoff), replay.lake, legacy_feeds),
            ingest_raw_tables(replay.inbox, replay.lake, full_refresh=True),
            ingest_raw_tables(replay.deliver(), replay.lake),
        ]
    )


def _numbered(reports: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, df in enumerate(reports, start=1)
    )
