"""Triggered streaming queries with exactly-once writes.

Spark retries a micro-batch with the same ID and rows, and the tables skip batches that are already
committed. Together, these let a flow stop at any point and resume without losing or duplicating
rows.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    percentile_approx,
    sort_array,
)
from pyspark.sql.types import StructType

from tillwatch.functions.clock import timestamp_literal
from tillwatch.storage.file_streams import get_slice_bytes
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import MAIN_WRITER, AppendTable
from tillwatch.streaming.run_log import RunLog

# PySpark starts its callback server on first use, and that initialization is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()
_MOST_SLICES = 1024


def drain(
    stream: DataFrame,
    checkpoint: Location,
    handle_batch: Callable[[DataFrame, int], object],
    *,
    resumes: bool,
    output_mode: str = "append",
) -> None:
    """Process all data available since the checkpoint with ``handle_batch``, then stop.

    ``resumes`` indicates that the target already contains batches. A missing checkpoint is then an
    error, because batch IDs would restart at zero and new rows would be skipped as duplicates.
    """
    if resumes and not checkpoint.exists():
        raise FileNotFoundError(
            f"The target has rows but no checkpoint at {checkpoint.path}"
        )
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(handle_batch)
    query = (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_in_landing_order(
    stream: DataFrame,
    checkpoint: Location,
    handle_slice: Callable[[DataFrame, int], object],
    *,
    resumes: bool,
) -> None:
    """Like :func:`drain`, but commit a large backlog in ascending ranges of ``landed_at``.

    Slice IDs are consecutive across micro-batches. The boundaries are persisted before the first
    slice is processed, so a retry produces the same slices and skips those already committed.
    """
    plans_folder = checkpoint / "slices"

    def read_boundaries(name: str) -> list[str]:
        return json.loads((plans_folder / name).read_text())

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        planned_batches = [name for name in plans_folder.children() if name.isdigit()]
        first_slice_id = batch_id + sum(
            len(read_boundaries(name))
            for name in planned_batches
            if int(name) < batch_id
        )
        size_bytes = int(
            str(batch_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        n_slices = min(
            math.ceil(size_bytes / get_slice_bytes(stream.sparkSession)), _MOST_SLICES
        )
        if n_slices <= 1 and str(batch_id) not in planned_batches:
            handle_slice(batch_df, first_slice_id)
            return
        # Filters are not pushed down to a micro-batch's files. Materialize it to enable data skipping.
        backlog_df = materialize(batch_df)
        if str(batch_id) not in planned_batches:
            staging = plans_folder / f"_draft-{uuid.uuid4().hex}"
            staging.write_text(
                json.dumps(_compute_slice_boundaries(backlog_df, n_slices))
            )
            staging.rename_to(plans_folder / str(batch_id))
        ranges = pairwise([None, *read_boundaries(str(batch_id)), None])
        for slice_id, (lower, upper) in enumerate(ranges, first_slice_id):
            slice_df = (
                backlog_df.filter(col("landed_at") > timestamp_literal(lower))
                if lower
                else backlog_df
            )
            slice_df = (
                slice_df.filter(col("landed_at") <= timestamp_literal(upper))
                if upper
                else slice_df
            )
            handle_slice(slice_df, slice_id)

    drain(stream, checkpoint, handle_batch, resumes=resumes)


def _compute_slice_boundaries(rows: DataFrame, n_slices: int) -> list[str]:
    """Return ``landed_at`` values that split the rows into about ``n_slices`` equal, non-empty slices."""
    quantiles = percentile_approx(
        "landed_at", [i / n_slices for i in range(1, n_slices)]
    )
    boundaries = array_except(quantiles, array(F.max("landed_at")))
    return rows.agg(sort_array(boundaries).cast("array<string>")).first()[0] or []


@dataclass(frozen=True)
class AppendFlow:
    """An append-only target table and the checkpoint of the stream that writes to it."""

    name: str
    table: AppendTable
    checkpoint: Location
    writer: str = MAIN_WRITER

    @classmethod
    def into(cls, lake: Lakehouse, name: str) -> AppendFlow:
        """Create a flow that writes to the named lakehouse table."""
        return cls(name, lake.appended(name), lake.checkpoint(name))

    def run(self, stream: DataFrame, log: RunLog | None = None) -> AppendTable:
        """Append the stream's new rows."""
        return self.run_through(stream, lambda batch_df: batch_df, stream.schema, log)

    def run_through(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
        log: RunLog | None = None,
    ) -> AppendTable:
        """Transform each new micro-batch and append the result, which must match ``schema``."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            written_df = self.table.append(transform(batch_df), batch_id, self.writer)
            if log is not None:
                log.rows_written(self.name, batch_id, written_df)

        self.table.create(schema)
        drain(
            stream,
            self.checkpoint,
            append_batch,
            resumes=bool(self.table.batches(self.writer)),
        )
        return self.table
