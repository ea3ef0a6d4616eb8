"""Readers for a data directory, which has one ``<table>.parquet`` file or folder per table.

The ``raw_<feed>`` tables contain one row per source record: the feed's fields as strings, then
``source_file``, ``record_no`` and ``landed_at``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import FEEDS, Feed
from tillwatch.session import (
    PARQUET_EXPANSION,
    configure_split_size,
    configure_advisory_partition_size,
    configure_shuffle_partitions,
)
from tillwatch.storage.file_streams import create_file_stream_reader
from tillwatch.storage.location import Location

SCHEMAS = {
    **{
        f"raw_{feed.name}": (
            f"{feed.text_schema}, source_file string, record_no bigint, landed_at timestamp_ntz"
        )
        for feed in FEEDS
    },
    "landing_files": "source_file string, landed_at timestamp_ntz, file_text string",
    "flow_events": (
        "event_id bigint, event_time timestamp_ntz, event_type string,"
        " origin struct<update_id: string, flow_name: string>,"
        " severity string, message string, details string"
    ),
    "source_configs": (
        "config_name string, entry_no bigint, source_name string, source_path string,"
        " file_format string, delimiter string, header boolean, target_table string,"
        " schema_location string, checkpoint_path string, bad_records_path string, active boolean"
    ),
    "group_members": "reader string, group_name string",
    "exchange_rates": (
        "rate_date date, currency string, units_per_usd decimal(18,6), published_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _configure_task_sizes(spark: SparkSession, data_dir: str) -> None:
    """Size input splits and shuffle partitions for the raw tables to keep tasks small."""
    configure_split_size(spark)
    configure_advisory_partition_size(spark)
    stored_bytes = sum(
        Location(spark, f"{data_dir}/raw_{feed.name}.parquet").size() for feed in FEEDS
    )
    configure_shuffle_partitions(spark, stored_bytes * PARQUET_EXPANSION)


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records."""
    _configure_task_sizes(spark, data_dir)
    return read_table(spark, data_dir, f"raw_{feed.name}")


def stream_raw(
    spark: SparkSession, data_dir: str, feed: Feed, *, sliced: bool = False
) -> DataFrame:
    """Stream a feed's raw records with :func:`create_file_stream_reader`, picking up new files."""
    _configure_task_sizes(spark, data_dir)
    table_name = f"raw_{feed.name}"
    escaped_dir = re.sub(r"([\[\]{}*?])", r"\\\1", str(data_dir))
    # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
    path_glob = f"{escaped_dir}/{{{table_name}}}.parquet"
    return (
        create_file_stream_reader(spark, sliced=sliced)
        .schema(SCHEMAS[table_name])
        .parquet(path_glob)
    )
