"""Lakehouse layers used as query inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS, MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.functions.clock import timestamp_literal
from tillwatch.jobs.names import RISK_KPIS
from tillwatch.operators.frames import union_all
from tillwatch.plans import gold
from tillwatch.plans.bronze import bronze_rows
from tillwatch.plans.quarantine import build_quarantine
from tillwatch.plans.silver import build_silver
from tillwatch.sources.tables import read_raw, read_table, stream_raw
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.parquet import create_compressed_writer
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.bronze import create_bronze_flow
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE
from tillwatch.streaming.run_log import EVENT_LOG
from tillwatch.streaming.silver import SilverTable


class Layers:
    """Layers computed lazily from a data directory's raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def bronze(self, feed: Feed) -> DataFrame:
        return bronze_rows(read_raw(self._spark, self._data_dir, feed), feed)

    def bronze_stream(self, feed: Feed) -> DataFrame:
        return bronze_rows(stream_raw(self._spark, self._data_dir, feed), feed)

    def silver(self, feed: Feed) -> DataFrame:
        return build_silver(self.bronze(feed), feed)

    def reusable(self, feed: Feed) -> DataFrame:
        """Return the feed's silver columns and ``landed_at``, materialized for repeated reads."""
        return materialize(self.silver(feed).select(*feed.columns, "landed_at"))

    def transactions(self) -> DataFrame:
        return self.silver(TRANSACTIONS)

    def merchants(self) -> DataFrame:
        return self.silver(MERCHANTS)

    def users(self) -> DataFrame:
        return self.silver(USERS)

    def quarantine(self) -> DataFrame:
        return union_all(build_quarantine(self.bronze(feed), feed) for feed in FEEDS)

    def kpis(self) -> DataFrame:
        return gold.risk_kpis(self.transactions(), self.merchants())

    def events(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "flow_events")


class StoredLayers(Layers):
    """Layers read from the ingestion job's output tables, so reports skip the cleaning step."""

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake.spark, lake.root.path)
        self._lake = lake

    def bronze(self, feed: Feed) -> DataFrame:
        return create_bronze_flow(self._lake, feed).table.read()

    def bronze_stream(self, feed: Feed) -> DataFrame:
        return create_bronze_flow(self._lake, feed).table.stream()

    def silver(self, feed: Feed) -> DataFrame:
        return SilverTable(self._lake, feed).read()

    def reusable(self, feed: Feed) -> DataFrame:
        return self.silver(feed).select(*feed.columns, "landed_at")

    def quarantine(self) -> DataFrame:
        return self._lake.appended(CONSOLIDATED_QUARANTINE).read()

    def kpis(self) -> DataFrame:
        return self._lake.snapshot(RISK_KPIS).read().drop(gold.TIMESTAMP_COLUMN)

    def events(self) -> DataFrame:
        return self._lake.appended(EVENT_LOG).read()


def load_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return the stored layers of an ingested lakehouse, or else derive them from raw tables."""
    lake = Lakehouse(spark, data_dir)
    is_ingested = lake.appended(EVENT_LOG).exists()
    return StoredLayers(lake) if is_ingested else Layers(spark, data_dir)


def landed_before(cutoff: str) -> Column:
    """Return a predicate for rows that landed before the cutoff, an ISO date or timestamp."""
    return col("landed_at") < timestamp_literal(cutoff)


class Replay:
    """A temporary lakehouse and input directory for replaying raw tables in batches."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.lake = Lakehouse(spark)
        self.inbox = (self.lake.root / "inbox").path
        self._data_dir = data_dir
        self._delivered = lit(False)

    def deliver(self, cutoff: str | None = None) -> str:
        """Append pending rows that landed before the cutoff (default: all) and return ``inbox``."""
        cutoff_filter = landed_before(cutoff) if cutoff else lit(True)

        def write_batch(feed: Feed) -> None:
            batch = read_raw(self.lake.spark, self._data_dir, feed).filter(
                cutoff_filter & ~self._delivered
            )
            create_compressed_writer(batch).mode("append").parquet(
                f"{self.inbox}/raw_{feed.name}.parquet"
            )

        run_concurrently(
            self.lake.spark, [partial(write_batch, feed) for feed in FEEDS]
        )
        self._delivered = cutoff_filter
        return self.inbox
