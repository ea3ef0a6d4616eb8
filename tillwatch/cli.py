"""Run the lakehouse's jobs, reports and SQL from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import TRANSACTIONS, feeds_with_allowed_codes
from tillwatch.jobs import catalog, gold, ingestion, observability, semantic, upkeep
from tillwatch.jobs.alerts import update_alerts
from tillwatch.jobs.listed_ingestion import ingest_listed_sources
from tillwatch.jobs.names import ALL_OBJECTS
from tillwatch.jobs.reports import table_report
from tillwatch.jobs.reprocess import reprocess_transactions
from tillwatch.jobs.serving import run_reader_query, create_reader_session
from tillwatch.jobs.setup import STANDARD_SOURCE_LIST, set_up_landing
from tillwatch.plans.access import ROW_FILTERS
from tillwatch.queries import all_queries
from tillwatch.session import (
    build_session,
    has_shuffle_partitions_setting,
    configure_shuffle_partitions,
)
from tillwatch.sources.landing import LandingZone
from tillwatch.sources.source_lists import load_active_entries
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.location import Location
from tillwatch.streaming.bronze import create_bronze_flow
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE
from tillwatch.streaming.run_log import EVENT_LOG
from tillwatch.streaming.silver import SilverTable

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_FOLDER_HELP = {
    "landing": "the folder where sources drop their files",
    "lake": "the root folder of the lakehouse",
    "data": "a lakehouse, or a folder of raw tables",
}


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the landing folders and a source list that describes them."""
    set_up_landing(LandingZone(spark, options.landing))


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest new files and update the bronze, silver, quarantine and gold tables."""
    landing = LandingZone(spark, options.landing)
    lake = Lakehouse(spark, options.lake)
    if options.bad_records:
        ingestion.store_bad_records(landing, lake)
    feeds = feeds_with_allowed_codes(
        **{field: codes.split(",") for field, codes in options.allow}
    )
    return ingestion.ingest_files(
        landing, lake, feeds, full_refresh=options.full_refresh
    )


def _ingest_listed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the active sources of a source list into their bronze tables."""
    landing = LandingZone(spark, options.landing)
    lake = Lakehouse(spark, options.lake)
    entries = load_active_entries(landing.metadata, options.source_list)
    return ingest_listed_sources(
        landing, lake, entries, keep_bad_records=options.bad_records
    )


def _rebuild_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the gold tables from all silver data."""
    lake = Lakehouse(spark, options.lake)
    gold.refresh_gold(lake, rebuild=True)
    catalog.refresh_published_catalogs(lake)
    return table_report(lake)


def _publish_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish changes to the risk KPIs since they were last published."""
    lake = Lakehouse(spark, options.lake)
    changes_df = gold.publish_kpi_changes(lake)
    catalog.refresh_published_catalogs(lake)
    return changes_df


def _create_star(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create or replace the seven objects of the star schema."""
    lake = Lakehouse(spark, options.lake)
    return semantic.SemanticLayer(lake).create(semantic.Silver.stored_in(lake))


def _refresh_star(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh all or selected star schema objects from silver."""
    lake = Lakehouse(spark, options.lake)
    return semantic.SemanticLayer(lake).refresh(
        semantic.Silver.stored_in(lake), options.objects
    )


def _alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update live anomalies, watchlist alerts, reversal pairs and latest transaction states."""
    return update_alerts(Lakehouse(spark, options.lake))


def _reprocess(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair transactions with recoverable formatting errors and add them to silver."""
    lake = Lakehouse(spark, options.lake)
    bronze_df = create_bronze_flow(lake, TRANSACTIONS).table.read()
    recovered_df = reprocess_transactions(bronze_df, SilverTable(lake, TRANSACTIONS))
    catalog.refresh_published_catalogs(lake)
    return recovered_df


def _observe(spark: SparkSession, options: Namespace) -> DataFrame:
    """Snapshot the event log and report on the monitoring views."""
    lake = Lakehouse(spark, options.lake)
    events_df = lake.appended(EVENT_LOG).read()
    quarantine_df = lake.appended(CONSOLIDATED_QUARANTINE).read()
    return observability.publish_monitoring(lake, events_df, quarantine_df)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL with the given groups' permissions. Refer to gold.dim_user as gold_dim_user."""
    lake = Lakehouse(spark, options.lake)
    row_filter = ROW_FILTERS[options.row_filter]
    return run_reader_query(
        create_reader_session(lake, options.groups, row_filter), options.statement
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Register the tables and views in the session catalog. Later jobs refresh these entries."""
    print(
        *catalog.publish(Lakehouse(spark, options.lake), options.environment), sep="\n"
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact small files in the append-only tables."""
    return upkeep.compact(
        Lakehouse(spark, options.lake), options.tables, options.target_mb * 2**20
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Overwrite dormant users' personal data, and list the old folders to delete."""
    for folder in upkeep.erase_dormant_users(
        Lakehouse(spark, options.lake), options.dormant_since
    ):
        print(folder.path)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders of old table versions, for a retention task to delete."""
    for folder in Lakehouse(spark, options.lake).superseded(options.keep):
        print(folder.path)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query."""
    return all_queries()[options.name](spark, options.data)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *folder_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler, input_option=folder_options[0])
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_HELP[option]
            )
        return subparser

    add_command("setup", _setup, "landing")
    ingest_parser = add_command("ingest", _ingest, "landing", "lake")
    ingest_listed_parser = add_command(
        "ingest-listed", _ingest_listed, "landing", "lake"
    )
    ingest_listed_parser.add_argument(
        "--source-list", default=STANDARD_SOURCE_LIST, help="the name of the list"
    )
    for command_parser in (ingest_parser, ingest_listed_parser):
        command_parser.add_argument(
            "--bad-records", action="store_true", help="keep malformed text too"
        )
    ingest_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all files"
    )
    ingest_parser.add_argument(
        "--allow",
        nargs=2,
        action="append",
        default=[],
        metavar=("FIELD", "CODES"),
        help="the allowed values of a field, such as: currency PEN,USD",
    )
    add_command("rebuild-gold", _rebuild_gold, "lake")
    add_command("publish-changes", _publish_changes, "lake")
    add_command("create-star", _create_star, "lake")
    add_command("refresh-star", _refresh_star, "lake").add_argument(
        "--objects", nargs="+", choices=ALL_OBJECTS, default=ALL_OBJECTS
    )
    add_command("alerts", _alerts, "lake")
    add_command("reprocess", _reprocess, "lake")
    add_command("observe", _observe, "lake")
    sql_parser = add_command("sql", _sql, "lake")
    sql_parser.add_argument("--group", dest="groups", action="append", required=True)
    sql_parser.add_argument("--row-filter", choices=ROW_FILTERS, default="by_country")
    sql_parser.add_argument("statement")
    add_command("publish", _publish, "lake").add_argument(
        "--environment", required=True
    )
    compact_parser = add_command("compact", _compact, "lake")
    compact_parser.add_argument(
        "--tables", nargs="+", default=upkeep.DEFAULT_COMPACTION_TABLES
    )
    compact_parser.add_argument(
        "--target-mb", type=int, default=upkeep.TARGET_FILE_BYTES // 2**20
    )
    add_command("erase", _erase, "lake").add_argument(
        "--dormant-since", required=True, metavar="DAY"
    )
    add_command("superseded", _superseded, "lake").add_argument(
        "--keep", type=int, default=2, help="how many versions of each table to keep"
    )
    add_command("query", _query, "data").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job exceptions propagate so that schedulers get a non-zero exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    spark = build_session()
    if options.run not in (
        _setup,
        _publish,
        _superseded,
    ) and not has_shuffle_partitions_setting(spark):
        configure_shuffle_partitions(
            spark, Location(spark, getattr(options, options.input_option)).size()
        )
    result_df = options.run(spark, options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
