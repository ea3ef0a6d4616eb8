"""Maintenance jobs that rewrite stored batches: compaction and PII erasure.

Neither job deletes files from a caller-provided lakehouse. Superseded folders are no longer read,
but remain in storage until the owner's retention task removes them.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, equal_null, lit, when, xxhash64

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import TRANSACTIONS, USERS
from tillwatch.jobs.alerts import has_alert_job_run, update_alerts
from tillwatch.jobs.catalog import refresh_published_catalogs
from tillwatch.jobs.names import APPENDED_TABLES
from tillwatch.jobs.reports import name_and_layer_columns, get_uncounted_batches
from tillwatch.operators.joins import salted_join
from tillwatch.plans import retention
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import BATCH_COLUMN, MAIN_WRITER, AppendTable
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE, quarantine_name
from tillwatch.streaming.run_log import EVENT_LOG
from tillwatch.streaming.silver import SilverTable

DEFAULT_COMPACTION_TABLES = (*APPENDED_TABLES, EVENT_LOG)
TARGET_FILE_BYTES = 128 * 2**20


def _process_pending_batches(lake: Lakehouse) -> None:
    """Ensure all streams are caught up before a rewrite, as they never read rewritten batches."""
    uncounted = get_uncounted_batches(lake).values()
    if any(batch.startswith(MAIN_WRITER) for batches in uncounted for batch in batches):
        raise RuntimeError("The last ingestion did not complete; run it again first")
    if has_alert_job_run(lake):
        update_alerts(lake)


def _file_sizes(table: AppendTable) -> dict[str, list[int]]:
    return {
        folder: list((table.location / folder).file_sizes(".parquet").values())
        for folder in table.folders()
    }


def _compact_table(lake: Lakehouse, name: str, target_bytes: int) -> tuple:
    table = lake.appended(name)
    rows_before = table.read().count()
    sizes_before = _file_sizes(table)
    small_file_counts = {
        folder: sum(size < target_bytes / 4 for size in sizes_before[folder])
        for folder in sizes_before
    }
    if sum(small_file_counts.values()) > 1:
        folders = [
            folder
            for folder in sizes_before
            if small_file_counts[folder] or not sizes_before[folder]
        ]
        table.merge_files(folders, target_bytes)
    lake.release(table.superseded(keep=1))
    file_counts = [
        sum(map(len, sizes.values())) for sizes in (sizes_before, _file_sizes(table))
    ]
    return name, rows_before, table.read().count(), *file_counts


def compact(
    lake: Lakehouse,
    tables: Collection[str] = DEFAULT_COMPACTION_TABLES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact batches with files under a quarter of ``target_bytes`` into target-sized files.

    The data is unchanged, and later runs do not reprocess it. Returns each table's row and file
    counts before and after compaction.
    """
    _process_pending_batches(lake)
    tasks = [partial(_compact_table, lake, name, target_bytes) for name in tables]
    results = run_concurrently(lake.spark, tasks)
    refresh_published_catalogs(lake)
    metrics = ("rows_before", "rows_after", "files_before", "files_after")
    schema = ", ".join(["name string", *(f"{metric} long" for metric in metrics)])
    return lake.spark.createDataFrame(results, schema).select(
        *name_and_layer_columns(), *metrics
    )


def find_dormant_users(lake: Lakehouse, cutoff: str) -> DataFrame:
    """Return the ``user_key`` of each user that :func:`erase_dormant_users` would erase."""
    bronze_df = lake.appended(f"bronze.{USERS.name}").read()
    return retention.dormant_users(
        bronze_df, SilverTable(lake, TRANSACTIONS).read(), cutoff
    )


def add_erasure_flag(
    df: DataFrame, user_key: Column, dormant_df: DataFrame
) -> DataFrame:
    """Add an ``is_erased`` column that flags rows belonging to dormant users."""
    keyed_df = df.withColumns({"user_key": user_key, "_spread": xxhash64("*")})
    flags_df = dormant_df.withColumn("is_erased", lit(True))
    joined_df = salted_join(
        keyed_df, flags_df, ["user_key"], "left", spread_by="_spread"
    )
    return joined_df.drop("user_key", "_spread").fillna({"is_erased": False})


def erase_dormant_users(lake: Lakehouse, cutoff: str) -> list[Location]:
    """Overwrite the PII of users known before the cutoff date and inactive since.

    Only batches that still contain their PII are rewritten, so the job is idempotent.
    Returns the superseded folders that still exist; erasure is complete once these are deleted.
    Landing files and bad records are not modified, and a full refresh re-ingests the files.
    """
    _process_pending_batches(lake)
    dormant_df = materialize(find_dormant_users(lake, cutoff))

    def mask_pii(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with dormant users' PII masked, and the affected rows before masking."""
        flagged_df = add_erasure_flag(df, retention.user_key(df), dormant_df)
        masks = retention.masked_columns(df)
        needs_erasure = col("is_erased") & ~equal_null(
            array(*masks), array(*masks.values())
        )
        updates = {
            name: when(needs_erasure, mask).otherwise(col(name))
            for name, mask in masks.items()
        }
        return flagged_df.withColumns(updates).select(df.columns), flagged_df.filter(
            needs_erasure
        )

    def erase_from_batches(name: str) -> list[Location]:
        table = lake.appended(name)
        _, affected_df = mask_pii(table.read_labelled(table.folders()))
        folder_by_batch = table.homes()
        if folders := {
            folder_by_batch[batch]
            for (batch,) in affected_df.select(BATCH_COLUMN).distinct().collect()
        }:
            table.rewrite(sorted(folders), lambda df: mask_pii(df)[0])
        return table.superseded(keep=1) + table.drafts()

    def erase_from_dimension() -> list[Location]:
        table = lake.snapshot("gold.dim_user")
        if table.exists():
            masked_df, affected_df = mask_pii(table.read())
            if not affected_df.isEmpty():
                table.replace(masked_df, inputs=table.inputs())
        return table.superseded(keep=1) + table.drafts()

    prefixes = ("bronze.", "silver.", "state.blocked_")
    append_tables = [
        *(prefix + USERS.name for prefix in prefixes),
        quarantine_name(USERS),
        CONSOLIDATED_QUARANTINE,
    ]
    tasks = [
        *(partial(erase_from_batches, name) for name in append_tables),
        erase_from_dimension,
    ]
    superseded = [
        folder for folders in run_concurrently(lake.spark, tasks) for folder in folders
    ]
    refresh_published_catalogs(lake)
    return lake.release(superseded + lake.other_generations())
