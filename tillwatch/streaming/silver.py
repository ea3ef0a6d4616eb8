"""Incremental micro-batch loading of the silver tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, ntile

from tillwatch.feeds import Feed
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.plans.silver import (
    DEDUP_KEY,
    validate_records,
    clean_records,
    deduplicate_arrivals,
    with_dedup_key,
)
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import MAIN_WRITER, format_batch_name
from tillwatch.streaming.flow import drain_in_landing_order
from tillwatch.streaming.run_log import RunLog

# Sequence number of each append to a silver table, so consumers can order rows by commit.
COMMIT_NO = "_commit_no"
# An ID is a prefix, shared by IDs issued together, followed by a serial number of this length.
_SERIAL_DIGITS = 5
_MAX_ID_RANGES = 128


class SilverTable:
    """A feed's append-only silver table, deduplicated by ID across its full history.

    The deduplication state consists of the IDs in this table and those of rejected first
    arrivals, which are stored in a separate state table. ``dropDuplicates`` is avoided because it
    keeps an arbitrary row per ID within a micro-batch rather than the earliest, sends all rows
    for a hot key to one task, and stores a second copy of every ID in its state store.
    """

    def __init__(self, lake: Lakehouse, feed: Feed) -> None:
        self.feed = feed
        self.name = f"silver.{feed.name}"
        self._rows = lake.appended(self.name)
        self._blocked = lake.appended(f"state.blocked_{feed.name}")
        self._checkpoint = lake.checkpoint(self.name)

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return self._rows.batches()

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the accepted rows of the given batches, or of all batches by default."""
        return self._rows.read(batches)

    def as_inputs(self) -> list[str]:
        """Return table-qualified batch names, for consumers that read several silver tables."""
        return [f"{self.name}/{batch}" for batch in self.batches()]

    def read_inputs(self, inputs: Iterable[str]) -> DataFrame:
        """Read batches by their :meth:`as_inputs` names, ignoring those of other tables."""
        parsed_inputs = (name.partition("/") for name in inputs)
        return self.read(
            batch for table_name, _, batch in parsed_inputs if table_name == self.name
        )

    def stream(self) -> DataFrame:
        """Return the accepted rows as a stream, with no ordering guarantee."""
        return self._rows.stream(sliced=True)

    def follow(self, bronze: DataFrame, log: RunLog | None = None) -> SilverTable:
        """Ingest the new rows of a bronze stream."""
        self._create(bronze)
        drain_in_landing_order(
            # Drop the hash up front: it is recomputed, and a micro-batch cannot prune columns.
            bronze.drop("_record_hash"),
            self._checkpoint,
            lambda batch_df, batch_id: self.absorb(batch_df, batch_id, log),
            resumes=bool(self._rows.batches(MAIN_WRITER)),
        )
        return self

    def absorb(
        self, bronze: DataFrame, batch_id: int, log: RunLog | None = None
    ) -> DataFrame:
        """Ingest one batch and return the appended rows. Batches must be in arrival order."""
        self._create(bronze)
        batch_name = format_batch_name(batch_id)
        validated_df = self._numbered(
            validate_records(self._unseen(bronze, batch_name), self.feed)
        )
        is_rejected = isnotnull("rejection_reason")
        self._rows.append_diverting(validated_df, batch_id, is_rejected, self._blocked)
        accepted_df = self._rows.read([batch_name])
        if log is not None:
            rejected_df = self._blocked.read([batch_name])
            log.rows_checked(
                self.name, batch_id, accepted_df, rejected_df, self.feed.rules
            )
        return accepted_df

    def insert(self, df: DataFrame, writer: str) -> None:
        """Append rows from outside the feed. They must be valid, with IDs not yet in the table."""
        numbered_df = self._numbered(df).select(*self._rows.schema.names)
        self._rows.append(numbered_df, len(self._rows.batches(writer)), writer)

    def _create(self, bronze: DataFrame) -> None:
        if not self._rows.exists():
            self._blocked.create(validate_records(bronze, self.feed).schema)
            self._rows.create(self._numbered(clean_records(bronze, self.feed)).schema)

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(COMMIT_NO, lit(len(self.batches())))

    def _unseen(self, bronze: DataFrame, batch_name: str) -> DataFrame:
        """Return the batch's earliest record for each ID not seen in any other batch.

        The batch's IDs define one range per prefix. Silver files are sorted by ID, so the scan
        skips other prefixes, and a key prefilter drops most remaining IDs before the shuffle.
        """
        feed, key = self.feed, self.feed.key
        deduped_df = deduplicate_arrivals(bronze, feed)
        accepted_batches, blocked_batches = (
            [batch for batch in table.batches() if batch != batch_name]
            for table in (self._rows, self._blocked)
        )
        if not accepted_batches:
            return deduped_df.drop(DEDUP_KEY)

        incoming_ids = materialize(clean_records(bronze, feed).select(key))
        ids_in_range = (
            self._rows.read(accepted_batches)
            .select(key)
            .filter(self._near(incoming_ids))
        )
        seen_ids = prefilter_by_keys(
            ids_in_range.union(self._blocked.read(blocked_batches).select(key)),
            incoming_ids,
            [key],
        )
        return deduped_df.join(with_dedup_key(seen_ids, feed), DEDUP_KEY, "anti").drop(
            DEDUP_KEY
        )

    def _near(self, ids: DataFrame) -> Column:
        """Build a range predicate from the min and max valid ID of each prefix in ``ids``.

        Adjacent ranges are merged as needed to stay within ``_MAX_ID_RANGES``.
        """
        key = self.feed.key
        bounds = [F.min("least").alias("least"), F.max("greatest").alias("greatest")]
        ranges = (
            ids.filter(self.feed.has_valid_key)
            .selectExpr(f"{key} AS least", f"{key} AS greatest")
            .groupBy(expr(f"left(least, length(least) - {_SERIAL_DIGITS})"))
            .agg(*bounds)
            .withColumn("range_no", ntile(_MAX_ID_RANGES).over(Window.orderBy("least")))
            .groupBy("range_no")
            .agg(*bounds)
            .collect()
        )
        return expr(
            _build_range_predicate(
                key, sorted((row.least, row.greatest) for row in ranges)
            )
        )


def _build_range_predicate(key: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate that tests whether ``key`` is in any of the sorted, disjoint ranges.

    The predicate is nested as a binary search, so each stored ID is compared with only a few bounds.
    """

    def exclude_gaps(subranges: Sequence[tuple[str, str]]) -> str:
        if len(subranges) == 1:
            return "true"
        left = subranges[: len(subranges) // 2]
        right = subranges[len(subranges) // 2 :]
        return (
            f"(({key} <= '{left[-1][1]}' AND {exclude_gaps(left)})"
            f" OR ({key} >= '{right[0][0]}' AND {exclude_gaps(right)}))"
        )

    if not ranges:
        return "false"
    return f"{key} >= '{ranges[0][0]}' AND {key} <= '{ranges[-1][1]}' AND {exclude_gaps(ranges)}"
