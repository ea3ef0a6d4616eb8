"""Config-driven ingestion into bronze, based on a stored source list."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from tillwatch.concurrency import run_concurrently
from tillwatch.operators.frames import union_all
from tillwatch.sources.landing import LandingZone
from tillwatch.sources.source_lists import SourceEntry
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.bronze import collect_bad_records, load_files
from tillwatch.streaming.flow import AppendFlow


def ingest_listed_sources(
    landing: LandingZone,
    lake: Lakehouse,
    entries: Sequence[SourceEntry],
    *,
    keep_bad_records: bool = False,
) -> DataFrame:
    """Append new files for each entry of a valid source list to its bronze ``target_table``.

    An entry's source path, absolute or relative, must be inside the landing zone. Relative
    checkpoint and bad-records paths are resolved against the lakehouse root. Returns cumulative
    file, record and distinct record counts per entry.
    """

    def ingest_entry(entry: SourceEntry, flow: AppendFlow) -> DataFrame:
        bronze = load_files(landing, entry.source, flow)
        if keep_bad_records and entry.bad_records_path:
            table = AppendTable(lake.root.resolve(entry.bad_records_path))
            checkpoint = lake.checkpoint(f"bad_records.{flow.writer}")
            bad_records_flow = AppendFlow(
                entry.bad_records_path, table, checkpoint, flow.writer
            )
            collect_bad_records(landing, entry.source, bad_records_flow)
        return _summarize_source(entry, bronze.read(bronze.batches(flow.writer)))

    tasks = [
        partial(ingest_entry, entry, flow)
        for entry, flow in zip(entries, _build_flows(lake, entries))
    ]
    return union_all(run_concurrently(lake.spark, tasks))


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _build_flows(lake: Lakehouse, entries: Sequence[SourceEntry]) -> list[AppendFlow]:
    """Build one flow per entry.

    Entries may share a table or a checkpoint path, so each gets a unique writer ID. The ID is
    derived from the entry's source and target, so it is stable when the list is reordered.
    """
    flows, key_counts = [], Counter()
    for entry in entries:
        flow_key = repr(
            (entry.source.feed.name, entry.source.folder, entry.target_table)
        )
        key_counts[flow_key] += 1
        writer_id = f"{_short_hash(flow_key)}.{key_counts[flow_key]}"
        table_name = f"bronze.{quote(entry.target_table, safe='')}"
        configured_path = entry.checkpoint_path
        checkpoint_dir = (
            lake.root.resolve(configured_path)
            if configured_path
            else lake.checkpoint(table_name)
        )
        if not checkpoint_dir.address.startswith(f"{lake.root.address}/"):
            # Several lakehouses may share a source list, and each needs its own checkpoint.
            checkpoint_dir /= _short_hash(lake.root.address)
        flows.append(
            AppendFlow(
                table_name,
                lake.appended(table_name),
                checkpoint_dir / writer_id,
                writer_id,
            )
        )
    return flows


def _summarize_source(entry: SourceEntry, bronze_df: DataFrame) -> DataFrame:
    return bronze_df.select(
        lit(entry.entry_no).cast("bigint").alias("entry_no"),
        lit(entry.source.feed.name).alias("source_name"),
        lit(entry.target_table).alias("target_table"),
        count_distinct("_source_file").alias("file_count"),
        count("*").alias("row_count"),
        count_distinct("_record_hash").alias("distinct_records"),
    )
