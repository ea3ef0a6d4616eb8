"""Latest state of each transaction, including the settlements and corrections silver ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from tillwatch.feeds import TRANSACTIONS
from tillwatch.operators.quality import filter_accepted
from tillwatch.plans.bronze import ARRIVAL_ORDER
from tillwatch.plans.silver import validate_records
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import KeyedTable
from tillwatch.streaming.flow import drain

LATEST_TRANSACTIONS = "silver.latest_transactions"

# IDs issued together share a batch prefix. Partitioning by that prefix instead of a hash lets an
# upsert skip the partitions of transactions that settled long ago.
_PARTITION_EXPR = "pmod(int(substring(transaction_id, 5, 8)), 4093)"


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per transaction ID. The merge is commutative and associative."""
    record = struct(*TRANSACTIONS.columns[1:], "last_arrival")
    return (
        states.groupBy("transaction_id")
        .agg(
            max_by(record, "last_arrival").alias("last"),
            F.min(struct("first_arrival", "first_status")).alias("first"),
            F.sum("valid_arrivals").alias("valid_arrivals"),
        )
        .select("transaction_id", "last.*", "first.*", "valid_arrivals")
    )


def upsert_latest(lake: Lakehouse, bronze: DataFrame) -> KeyedTable:
    """Upsert the valid rows of a bronze transaction stream. Batches may arrive in any order."""
    table = lake.keyed(LATEST_TRANSACTIONS, ["transaction_id"], _PARTITION_EXPR)
    arrival_order = struct(*ARRIVAL_ORDER)
    states = filter_accepted(validate_records(bronze, TRANSACTIONS)).select(
        *TRANSACTIONS.columns,
        arrival_order.alias("last_arrival"),
        arrival_order.alias("first_arrival"),
        col("status").alias("first_status"),
        expr("1L AS valid_arrivals"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize only when merging into existing rows, which reads the batch more than once.
        updates = materialize(batch_df) if table.was_changed() else batch_df
        table.merge(
            updates,
            lambda existing: _merge_states(updates.unionByName(existing)),
            batch_id + 1,
        )

    table.create(states.schema)
    drain(
        states,
        lake.checkpoint(LATEST_TRANSACTIONS),
        upsert_batch,
        resumes=table.was_changed(),
    )
    return table
