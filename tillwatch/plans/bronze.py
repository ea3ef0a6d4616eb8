"""Bronze layer: every record exactly as delivered, with source and ingestion metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwatch.feeds import Feed
from tillwatch.functions.clock import utc_now

# Total ordering of records by arrival. File names alone do not reliably reflect arrival order.
ARRIVAL_ORDER = ("landed_at", "_source_file", "record_no")

# Audit columns that depend only on the delivery, not on the processing time.
LINEAGE_COLUMNS = ("_source_name", "_source_file", "_record_hash")


def record_hash(feed: Feed, struct_column: str | None = None) -> Column:
    """Return the SHA-256 of the non-null source fields of a row or struct, joined by '||'."""
    fields = f"{struct_column}.*" if struct_column else ", ".join(feed.columns)
    return expr(f"sha2(concat_ws('||', {fields}), 256)")


def bronze_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add audit columns to a batch or streaming DataFrame of raw records."""
    return raw.select(
        *feed.columns,
        lit(feed.name).alias("_source_name"),
        col("source_file").alias("_source_file"),
        utc_now().alias("_ingestion_timestamp"),
        record_hash(feed).alias("_record_hash"),
        "record_no",
        "landed_at",
    )


def record_locator_columns() -> list[Column]:
    """Return ``source_file`` and ``record_no``, which together identify a delivered record."""
    return [col("_source_file").alias("source_file"), col("record_no")]
