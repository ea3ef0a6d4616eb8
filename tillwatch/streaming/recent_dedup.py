"""Streaming deduplication with state bounded by a time-to-live (TTL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.feeds import Feed
from tillwatch.functions.clock import day_interval
from tillwatch.operators.dedup import filter_first_after_gap, get_first_per_period
from tillwatch.operators.quality import filter_accepted
from tillwatch.plans.bronze import ARRIVAL_ORDER
from tillwatch.plans.silver import (
    DEDUP_KEY,
    validate_records,
    clean_records,
    with_dedup_key,
)
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.flow import drain_in_landing_order


def deduplicate_recent(
    lake: Lakehouse, feed: Feed, bronze: DataFrame, ttl_days: int = 7
) -> AppendTable:
    """Append the valid rows of a bronze stream whose ID was not seen in the preceding ``ttl_days``.

    Batches must be in arrival order. Unlike ``dropDuplicatesWithinWatermark``, every occurrence
    of an ID resets its TTL, even if the row is dropped. Each batch writes the unexpired IDs as a
    new version of a state table, and a retried batch reads the previous batch's version.
    """
    table_name = f"silver.recent_{feed.name}"
    table = lake.appended(table_name)
    state_table = lake.snapshot(f"state.recent_{feed.name}")

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = with_dedup_key(batch_df, feed)
        occurrences = keyed_df.select(DEDUP_KEY, col("landed_at").alias("last_seen"))
        previous_state = (
            state_table.read(batch_id - 1) if batch_id else occurrences.limit(0)
        )
        first_per_period = get_first_per_period(
            keyed_df, DEDUP_KEY, ARRIVAL_ORDER, ttl_days
        )
        deduped_df = filter_first_after_gap(
            first_per_period,
            occurrences,
            previous_state,
            DEDUP_KEY,
            "landed_at",
            ttl_days,
        )
        table.append(
            filter_accepted(validate_records(deduped_df, feed)).drop(DEDUP_KEY),
            batch_id,
        )
        state_table.replace(
            _get_unexpired_keys(occurrences.union(previous_state), ttl_days), batch_id
        )

    arrivals = bronze.select(*feed.columns, *ARRIVAL_ORDER)
    table.create(clean_records(arrivals, feed).schema)
    is_resuming = bool(table.batches())
    drain_in_landing_order(
        arrivals, lake.checkpoint(table_name), deduplicate_batch, resumes=is_resuming
    )
    return table


def _get_unexpired_keys(occurrences: DataFrame, ttl_days: int) -> DataFrame:
    cutoff = occurrences.select(F.max("last_seen") - day_interval(ttl_days)).scalar()
    unexpired_df = occurrences.filter(col("last_seen") >= cutoff)
    return unexpired_df.groupBy(DEDUP_KEY).agg(F.max("last_seen").alias("last_seen"))
