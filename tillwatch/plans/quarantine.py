"""Quarantine rejected records with their reasons, and recover those with minor formatting errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, create_map, expr, lit, struct, upper

from tillwatch.feeds import TRANSACTIONS, Feed
from tillwatch.functions.clock import utc_now
from tillwatch.functions.json_text import to_compact_json
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.operators.quality import filter_accepted, filter_rejected
from tillwatch.plans.bronze import (
    ARRIVAL_ORDER,
    LINEAGE_COLUMNS,
    record_locator_columns,
    record_hash,
)
from tillwatch.plans.silver import validate_records

# Space, tab and no-break space.
_PADDING = " \t\u00a0"


def _get_rejected_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return cleaned invalid rows with their rejection reason and raw fields (in ``delivered``)."""
    rejected = filter_rejected(
        validate_records(bronze.withColumn("delivered", struct(*feed.columns)), feed)
    )
    # Rehashing the few rejected rows is cheaper than reading or computing the hash of every row.
    return rejected.withColumn("_record_hash", record_hash(feed, "delivered"))


def build_quarantine(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid record in a batch or stream, including duplicates.

    The landing time is used as the processing timestamp so that replays are deterministic.
    """
    return _get_rejected_records(bronze, feed).select(
        lit(feed.name).alias("source_name"),
        *record_locator_columns(),
        "rejection_reason",
        col("landed_at").alias("processing_timestamp"),
        to_compact_json(*feed.columns, *LINEAGE_COLUMNS).alias("raw_record"),
    )


def quarantine_all(
    df: DataFrame,
    source_name: str,
    reason: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert all rows to the quarantine schema with one reason; passthrough columns come first."""
    return df.select(
        *passthrough_columns,
        lit(source_name).alias("source_name"),
        lit(reason).alias("rejection_reason"),
        utc_now().alias("processing_timestamp"),
        to_compact_json(*df.columns).alias("raw_record"),
    )


def original_values(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the name and raw value of the field that caused each record's rejection."""
    field_by_reason = create_map(
        *[
            lit(key_or_value)
            for field in feed.fields
            for reason in field.rule.faults
            for key_or_value in (reason, field.name)
        ]
    )
    when_clauses = " ".join(
        f"WHEN '{column}' THEN delivered.{column}" for column in feed.columns
    )
    return (
        _get_rejected_records(bronze, feed)
        .withColumn("field_name", field_by_reason[col("rejection_reason")])
        .select(
            *record_locator_columns(),
            "rejection_reason",
            "field_name",
            expr(f"CASE field_name {when_clauses} END").alias("original_value"),
        )
    )


def recover_transactions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Recover rejected transactions that are valid after trimming IDs and dates and uppercasing IDs.

    Returns silver rows with their ``previous_reason``: the earliest valid record for each repaired
    ID that is not already in silver.
    """

    def trim_padding(column: str) -> Column:
        return btrim(column, lit(_PADDING))

    id_columns = ("transaction_id", "user_id", "merchant_id")
    audit_columns = [
        column for column in bronze.columns if column not in TRANSACTIONS.columns
    ]
    repaired = (
        _get_rejected_records(bronze, TRANSACTIONS)
        .select(
            "delivered.*",
            *audit_columns,
            col("rejection_reason").alias("previous_reason"),
        )
        .withColumns({column: upper(trim_padding(column)) for column in id_columns})
        .withColumn("transaction_date", trim_padding("transaction_date"))
    )
    valid = filter_accepted(validate_records(repaired, TRANSACTIONS))
    deduplicated = deduplicate_by_key(valid, ["transaction_id"], ARRIVAL_ORDER)
    return deduplicated.join(
        silver.select("transaction_id"), "transaction_id", "left_anti"
    )
