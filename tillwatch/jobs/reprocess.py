"""Reprocess quarantined transactions that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.plans.quarantine import recover_transactions
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.silver import SilverTable


def reprocess_transactions(bronze_df: DataFrame, silver: SilverTable) -> DataFrame:
    """Insert transactions that pass validation after repair into silver, and return them.

    Repairs read from bronze because the quarantine does not retain unparseable values. Existing
    silver rows and the quarantine are left unchanged, and a second run is a no-op.
    """
    recovered_df = materialize(recover_transactions(bronze_df, silver.read()))
    if not recovered_df.isEmpty():
        silver.insert(recovered_df, writer="reprocessed")
    return recovered_df
