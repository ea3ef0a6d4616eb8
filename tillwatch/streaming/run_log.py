"""Event log written by pipeline runs and read by the monitoring views."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, to_json, xxhash64
from pyspark.sql.types import StructType

from tillwatch.functions.clock import utc_now
from tillwatch.operators.quality import Rule, aggregate_rule_results
from tillwatch.sources.tables import SCHEMAS
from tillwatch.storage.lakehouse import Lakehouse

EVENT_LOG = "observability.flow_events"


def _build_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


class RunLog:
    """Writes the events of a single run to the lakehouse event log.

    Writes are idempotent per flow and batch ID, so retries do not duplicate events. Events use
    the current timestamp by default. With ``by_landing_day``, a batch emits one event per landing
    date, timestamped with that day's latest landing time, so a backfill can rebuild log history.
    """

    def __init__(self, lake: Lakehouse, *, by_landing_day: bool = False) -> None:
        self.update_id = f"run-{uuid.uuid4()}"
        self.table = lake.appended(EVENT_LOG)
        self.table.create(StructType.fromDDL(SCHEMAS["flow_events"]))
        self._by_landing_day = by_landing_day
        # A full refresh resets batch IDs to zero but keeps the log, so scope writers by generation.
        self._writer_suffix = f".{lake.generation}" if lake.generation else ""

    @contextmanager
    def running(self) -> Iterator[RunLog]:
        """Log the start of the run, and whether it completed or failed."""
        self._state(0, "RUNNING", "Run started.")
        try:
            yield self
        except Exception as error:
            self._state(
                1, "FAILED", f"Run failed with {type(error).__name__}.", "ERROR"
            )
            raise
        self._state(1, "COMPLETED", "Run completed.")

    def rows_written(self, flow_name: str, batch_id: int, df: DataFrame) -> None:
        """Log the number of rows a flow wrote in a batch."""
        self._progress(
            flow_name, batch_id, df, metrics=_build_struct(num_output_rows=count("*"))
        )

    def rows_checked(
        self,
        flow_name: str,
        batch_id: int,
        accepted_df: DataFrame,
        rejected_df: DataFrame,
        rules: Sequence[Rule],
    ) -> None:
        """Log a batch's accepted and rejected row counts and per-rule data quality results."""
        rejected_count = count("rejection_reason")
        self._progress(
            flow_name,
            batch_id,
            rejected_df.unionByName(
                accepted_df.select("landed_at"), allowMissingColumns=True
            ),
            metrics=_build_struct(num_output_rows=count("*") - rejected_count),
            data_quality=_build_struct(
                dropped_records=rejected_count,
                expectations=aggregate_rule_results(rules, flow_name),
            ),
        )

    def _progress(
        self, flow_name: str, batch_id: int, df: DataFrame, **details: Column
    ) -> None:
        if self._by_landing_day:
            # Quarantine tables store the landing time as processing_timestamp.
            landing_col = (
                "landed_at" if "landed_at" in df.columns else "processing_timestamp"
            )
            grouped = df.groupBy(to_date(landing_col))
            event_time = F.max(landing_col)
        else:
            grouped, event_time = df.groupBy(), utc_now()
        details_df = grouped.agg(
            event_time.alias("event_time"),
            _build_struct(status=lit("RUNNING"), **details).alias("facts"),
        )
        message = f"{flow_name} wrote batch {batch_id}."
        events = self._events(details_df, "flow_progress", flow_name, message, "INFO")
        self.table.append(events, batch_id, writer=flow_name + self._writer_suffix)

    def _state(
        self, step: int, state: str, message: str, severity: str = "INFO"
    ) -> None:
        details_df = self.table.spark.range(1, numPartitions=1).select(
            utc_now().alias("event_time"),
            _build_struct(state=lit(state)).alias("facts"),
        )
        events = self._events(details_df, "update_progress", None, message, severity)
        self.table.append(events, step, writer=self.update_id)

    def _events(
        self,
        details_df: DataFrame,
        event_type: str,
        flow_name: str | None,
        message: str,
        severity: str,
    ) -> DataFrame:
        origin = _build_struct(
            update_id=lit(self.update_id), flow_name=lit(flow_name).cast("string")
        )
        return details_df.select(
            xxhash64(origin, lit(message), "event_time").alias("event_id"),
            "event_time",
            lit(event_type).alias("event_type"),
            origin.alias("origin"),
            lit(severity).alias("severity"),
            lit(message).alias("message"),
            to_json(_build_struct(**{event_type: col("facts")})).alias("details"),
        )
