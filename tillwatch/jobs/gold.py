"""Refresh the gold tables and publish the KPI change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.functions.clock import utc_now
from tillwatch.jobs.names import (
    DAILY_REVERSAL_RATE,
    MERCHANT_ANOMALIES,
    RISK_KPIS,
    USER_CHANNEL_SUMMARY,
)
from tillwatch.operators.changes import build_change_feed
from tillwatch.operators.frames import sort_partitions_by_date
from tillwatch.operators.joins import broadcast_if_fits, split_by_keys
from tillwatch.plans import gold
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming.run_log import RunLog
from tillwatch.streaming.silver import SilverTable

RISK_KPIS_IN_USD = "gold.risk_kpis_in_usd"
KPI_CHANGES = "gold.risk_kpi_changes"


def write_gold_table(
    lake: Lakehouse,
    name: str,
    df: DataFrame,
    log: RunLog | None = None,
    inputs: Sequence[str] = (),
    untouched: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a gold table with ``df`` plus any ``untouched`` rows.

    Rows from ``df`` get the current timestamp, while ``untouched`` rows keep theirs. Returns the
    stored table without the timestamp column.
    """
    table = lake.snapshot(name)
    timestamped_df = sort_partitions_by_date(df, "transaction_date").withColumn(
        gold.TIMESTAMP_COLUMN, utc_now()
    )
    if untouched is not None:
        timestamped_df = timestamped_df.unionByName(untouched)
    stored_df = table.replace(timestamped_df, inputs=inputs)
    if log is not None:
        log.rows_written(name, table.versions()[-1], stored_df)
    return stored_df.drop(gold.TIMESTAMP_COLUMN)


def get_recomputed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of a gold table version that were recomputed since an older version."""
    old_timestamps_df = old_df.select(gold.TIMESTAMP_COLUMN).distinct()
    # Safe to broadcast: a version has at most one distinct timestamp per run.
    return new_df.join(broadcast(old_timestamps_df), gold.TIMESTAMP_COLUMN, "anti")


class _IncrementalUpdater:
    """Updates gold tables built from transactions and a dimension (merchants or users)."""

    def __init__(
        self, lake: Lakehouse, feed: Feed, log: RunLog | None, rebuild: bool
    ) -> None:
        self._lake = lake
        self._feed = feed
        self._log = log
        self._rebuild = rebuild
        self._transactions = SilverTable(lake, TRANSACTIONS)
        self._parties = SilverTable(lake, feed)
        self._inputs = self._transactions.as_inputs() + self._parties.as_inputs()

    def by_key(
        self, name: str, transform: Callable[..., DataFrame], grain: Sequence[str]
    ) -> DataFrame:
        """Merge new transactions by key and backfill rows for late-arriving dimension records."""

        def update(
            new_inputs: list[str], stored_df: DataFrame | None
        ) -> tuple[DataFrame, DataFrame | None]:
            transactions_df = self._transactions.read_inputs(new_inputs)
            affected_df = None
            if stored_df is not None:
                join_key = self._feed.key
                new_keys_df = self._arrived(new_inputs)
                matched_df, unmatched_df = split_by_keys(
                    stored_df, transactions_df, grain
                )
                affected_df = matched_df.unionByName(
                    unmatched_df.join(new_keys_df, join_key, "semi")
                )
                stored_df = unmatched_df.join(new_keys_df, join_key, "anti")
            return (
                transform(
                    transactions_df,
                    self._parties.read_inputs(self._inputs),
                    affected_df,
                ),
                stored_df,
            )

        return self._updated(name, update)

    def by_date(
        self, name: str, transform: Callable[[DataFrame], DataFrame], kpis_df: DataFrame
    ) -> None:
        """Recompute, from the KPIs, the dates affected by new transactions or new merchants."""

        def update(
            new_inputs: list[str], stored_df: DataFrame | None
        ) -> tuple[DataFrame, DataFrame | None]:
            if stored_df is None:
                return transform(kpis_df), None
            backfilled_df = kpis_df.join(
                self._arrived(new_inputs), self._feed.key, "semi"
            )
            date_col = col("transaction_date")
            dates_df = (
                self._transactions.read_inputs(new_inputs)
                .select(date_col)
                .union(backfilled_df.select(date_col))
            )
            is_affected = date_col.isin(
                dates_df.agg(collect_set(date_col.cast("string"))).first()[0]
            )
            return transform(kpis_df.filter(is_affected)), stored_df.filter(
                ~is_affected
            )

        self._updated(name, update)

    def _arrived(self, new_inputs: list[str]) -> DataFrame:
        new_keys_df = self._parties.read_inputs(new_inputs).select(self._feed.key)
        return broadcast_if_fits(new_keys_df, self._feed.possible_ids)

    def _updated(self, name: str, update: Callable[..., tuple]) -> DataFrame:
        table = self._lake.snapshot(name)
        needs_rebuild = self._rebuild or not table.inputs()
        new_inputs = self._inputs if needs_rebuild else table.not_covered(self._inputs)
        if not new_inputs and not needs_rebuild:
            return table.read().drop(gold.TIMESTAMP_COLUMN)
        recomputed_df, untouched_df = update(
            new_inputs, None if needs_rebuild else table.read()
        )
        return write_gold_table(
            self._lake, name, recomputed_df, self._log, self._inputs, untouched_df
        )


def refresh_gold(
    lake: Lakehouse, log: RunLog | None = None, *, rebuild: bool = False
) -> None:
    """Refresh the four gold tables from the current silver tables.

    Silver is append-only and gold totals are additive, so each table is computed from its last
    version plus any unprocessed silver batches; ``rebuild`` reads all of silver instead.
    Unaffected rows are copied without a shuffle, and a table with no new input is not rewritten.
    The daily rates and anomalies are derived from the stored KPIs.
    """
    merchant_updater, user_updater = (
        _IncrementalUpdater(lake, feed, log, rebuild) for feed in (MERCHANTS, USERS)
    )

    def refresh_merchant_tables() -> None:
        kpis_df = merchant_updater.by_key(RISK_KPIS, gold.risk_kpis, gold.KPI_GRAIN)
        run_concurrently(
            lake.spark,
            [
                lambda: merchant_updater.by_date(
                    DAILY_REVERSAL_RATE, gold.daily_reversal_rate, kpis_df
                ),
                lambda: merchant_updater.by_date(
                    MERCHANT_ANOMALIES, gold.merchant_anomalies, kpis_df
                ),
            ],
        )

    def refresh_user_summary() -> None:
        user_updater.by_key(
            USER_CHANNEL_SUMMARY, gold.user_channel_summary, gold.USER_GRAIN
        )

    run_concurrently(lake.spark, [refresh_merchant_tables, refresh_user_summary])


def publish_kpi_changes(lake: Lakehouse, since: int | None = None) -> DataFrame:
    """Append the risk KPI changes since version ``since`` to the change table and return them.

    ``since`` defaults to the last published version, so no change is lost between calls, and the
    first call emits every row as an insert. Republishing the same changes is a no-op.
    """
    kpi_table = lake.snapshot(RISK_KPIS)
    change_table = lake.appended(KPI_CHANGES)
    if since is None:
        since = change_table.last_batch_id()
    new_df = kpi_table.read()
    latest_version = kpi_table.versions()[-1]
    old_df = new_df.limit(0) if since is None else kpi_table.read(since)
    changes_df = build_change_feed(
        old_df, new_df, gold.KPI_GRAIN, ignore=[gold.TIMESTAMP_COLUMN]
    )
    return change_table.append(
        changes_df.selectExpr("*", f"{latest_version} AS version"),
        batch_id=latest_version,
    )
