"""Jobs that create and refresh the semantic layer's star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS
from tillwatch.functions.clock import utc_now
from tillwatch.jobs.catalog import refresh_published_catalogs
from tillwatch.jobs.names import AGGREGATES, ALL_OBJECTS, DIMENSIONS, FACT
from tillwatch.operators.frames import sort_partitions_by_date, compute_table_stats
from tillwatch.plans import star
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import KeyedTable, SnapshotTable, day_partition_expr
from tillwatch.streaming.silver import SilverTable

_USAGE_TABLE = "state.star_usage"
_MERCHANT_DAYS_TABLE = "state.star_merchant_days"


@dataclass(frozen=True)
class Silver:
    """The three silver tables that the star schema is built from.

    An incremental refresh needs the tables' ``batches`` and a ``transactions_of`` function that
    reads a subset of them. Otherwise, a refresh does a full rebuild.
    """

    transactions: DataFrame
    merchants: DataFrame
    users: DataFrame
    batches: Sequence[str] = ()
    transactions_of: Callable[[Iterable[str]], DataFrame] | None = None

    @classmethod
    def stored_in(cls, lake: Lakehouse) -> Silver:
        tables = [SilverTable(lake, feed) for feed in FEEDS]
        batches = [batch for table in tables for batch in table.as_inputs()]
        return cls(
            *[table.read_inputs(batches) for table in tables],
            batches,
            tables[0].read_inputs,
        )

    def new_to(self, table: SnapshotTable | KeyedTable) -> list[str] | None:
        """Return the batches not yet loaded into the table, or None if unknown."""
        return (
            table.not_covered(self.batches) if self.batches and table.inputs() else None
        )


class SemanticLayer:
    """The seven tables of the star schema. The fact table is partitioned by day.

    Each table is updated atomically, so a failed job leaves its previous contents readable. Two
    small state tables hold running totals, one for the dimensions and one for the aggregates, so
    a refresh can skip already processed silver transactions and unchanged fact partitions.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self._lake = lake
        self._fact = lake.keyed(
            f"gold.{FACT}", star.FACT_GRAIN, day_partition_expr("date_id")
        )
        self._usage = lake.snapshot(_USAGE_TABLE)

    def table(self, name: str) -> SnapshotTable | KeyedTable:
        """Return the table that backs the named object."""
        if name not in ALL_OBJECTS:
            raise ValueError(f"Unknown object {name!r}; expected one of {ALL_OBJECTS}")
        return self._fact if name == FACT else self._lake.snapshot(f"gold.{name}")

    def exists(self) -> bool:
        return self._fact.exists()

    def read(self, name: str) -> DataFrame:
        """Read a table without its audit timestamp column."""
        return self.table(name).read().drop(star.STAMP)

    def store(self, name: str, df: DataFrame, batches: Sequence[str] = ()) -> DataFrame:
        """Create or replace a table, record its input batches, and return it as in :meth:`read`."""
        output_df = df if name == FACT else sort_partitions_by_date(df, "date_id")
        timestamped_df = output_df.withColumn(star.STAMP, utc_now())
        return self.table(name).replace(timestamped_df, inputs=batches).drop(star.STAMP)

    def build(self, silver: Silver) -> None:
        """Create or replace all tables from the full silver data."""

        def build_fact() -> DataFrame:
            self._update_fact(silver, None)
            return self._merchant_days()

        build_dimensions = partial(self._update_dimensions, silver, None, DIMENSIONS)
        daily_df, _ = run_concurrently(self._lake.spark, [build_fact, build_dimensions])
        self._update_aggregates(daily_df, AGGREGATES)

    def create(self, silver: Silver) -> DataFrame:
        """Run :meth:`build`, publish the result, and return :meth:`row_counts`."""
        self.build(silver)
        refresh_published_catalogs(self._lake)
        return self.row_counts()

    def refresh(
        self, silver: Silver, objects: Collection[str] = ALL_OBJECTS
    ) -> DataFrame:
        """Refresh existing tables and return their row counts with the refresh timestamp."""
        missing = [name for name in objects if not self.table(name).exists()]
        if missing:
            raise FileNotFoundError(
                f"Create the semantic layer before refreshing {missing}"
            )
        stale = {name for name in objects if silver.new_to(self.table(name)) != []}
        if dimensions := stale.intersection(DIMENSIONS):
            self._update_dimensions(silver, silver.new_to(self._usage), dimensions)
        if FACT in stale:
            self._update_fact(silver, silver.new_to(self._fact))
        if aggregates := stale.intersection(AGGREGATES):
            self._update_aggregates(self._merchant_days(), aggregates)
        refresh_published_catalogs(self._lake)
        return self.row_counts(objects).select(
            utc_now().alias("refresh_timestamp"), "*"
        )

    def merge_into_fact(
        self, transactions: DataFrame, batches: Sequence[str]
    ) -> DataFrame:
        """Upsert the batches' silver transactions into the fact table and return the changed rows.

        Only partitions with new transactions are read and rewritten. Batch names are committed
        with the data, so merging the same batches again is a no-op.
        """
        merged_batches = self._fact.inputs()
        if not merged_batches:
            raise ValueError(
                "The fact was stored without the names of the batches it holds"
            )
        overlap = set(batches).intersection(merged_batches)
        if overlap == set(batches):
            return star.compute_fact_upserts(self._fact.read(), transactions.limit(0))
        if overlap:
            raise ValueError(
                f"The fact already holds a part of these batches: {sorted(overlap)}"
            )

        existing_df = self._fact.read_partitions_of(star.fact_measures(transactions))
        changes_df = materialize(star.compute_fact_upserts(existing_df, transactions))
        timestamped_df = changes_df.drop("change_type").withColumn(
            star.STAMP, utc_now()
        )
        self._fact.upsert(timestamped_df, inputs=[*merged_batches, *batches])
        return changes_df

    def row_counts(self, objects: Collection[str] = ALL_OBJECTS) -> DataFrame:
        """Return each table's row count as of this call, even if evaluated later."""
        counts = compute_table_stats({name: self.read(name) for name in objects})
        return counts.selectExpr("name AS object_name", "row_count")

    def _store_all(
        self,
        definitions: Mapping[str, DataFrame],
        names: Collection[str],
        batches: Sequence[str],
    ) -> None:
        tasks = [
            partial(self.store, name, definitions[name], batches) for name in names
        ]
        run_concurrently(self._lake.spark, tasks)

    def _update_dimensions(
        self, silver: Silver, new_batches: Sequence[str] | None, names: Collection[str]
    ) -> None:
        """Update the dimensions with ``new_batches``, or rebuild if None, like ``_update_fact``."""
        if new_batches is None:
            self._usage.replace(
                star.aggregate_usage(silver.transactions), inputs=silver.batches
            )
        elif new_batches:
            updated_usage = star.aggregate_usage(
                silver.transactions_of(new_batches), self._usage.read()
            )
            self._usage.replace(updated_usage, inputs=silver.batches)
        usage = self._usage.read()
        dimensions = {
            "dim_merchant": star.dim_merchant(silver.merchants),
            "dim_user": star.dim_user(silver.users, usage),
            "dim_channel": star.dim_channel(usage),
            "dim_date": star.dim_date(usage),
        }
        self._store_all(dimensions, names, silver.batches)

    def _update_fact(self, silver: Silver, new_batches: Sequence[str] | None) -> None:
        if new_batches is None:
            self.store(
                FACT, star.fact_transactions(silver.transactions), silver.batches
            )
        else:
            self.merge_into_fact(silver.transactions_of(new_batches), new_batches)

    def _update_aggregates(self, daily_df: DataFrame, names: Collection[str]) -> None:
        merchants = self.read("dim_merchant")
        aggregates = {
            "mv_risk_by_merchant_channel": star.aggregate_risk_by_merchant_channel(
                daily_df, merchants
            ),
            "mv_daily_reversal_rate": star.compute_daily_reversal_rate(
                daily_df, merchants
            ),
        }
        common_batches = set(self._fact.inputs()).intersection(
            self.table("dim_merchant").inputs()
        )
        self._store_all(aggregates, names, sorted(common_batches))

    def _merchant_days(self) -> DataFrame:
        """Update daily merchant totals, aggregating only new or rewritten fact partitions."""
        table = self._lake.snapshot(_MERCHANT_DAYS_TABLE)
        folders = self._fact.folders()
        unchanged = set(folders).intersection(table.inputs())
        daily_df = star.merchant_days(self._fact.read(sorted(set(folders) - unchanged)))
        if unchanged:
            partition_values = ", ".join(
                folder.rpartition("=")[2] for folder in unchanged
            )
            daily_df = daily_df.unionByName(
                table.read().filter(
                    f"{day_partition_expr('date_id')} IN ({partition_values})"
                )
            )
        return table.replace(daily_df, inputs=folders)
