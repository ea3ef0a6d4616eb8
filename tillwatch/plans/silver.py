"""Silver layer: keep the earliest record per ID, clean it and validate it against the feed's rules.

Deduplication runs before validation, so if the earliest record is invalid, its valid duplicates
are dropped too. :mod:`tillwatch.plans.audits` reports the records lost that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.feeds import Feed
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.operators.joins import broadcast_if_fits
from tillwatch.operators.packed_text import pack_text_columns, unpacked
from tillwatch.operators.quality import filter_accepted, with_rejection_reason
from tillwatch.plans.bronze import ARRIVAL_ORDER, record_hash

DEDUP_KEY = "_dedup_key"


def clean_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Clean the feed's fields, leaving other columns unchanged."""
    return bronze.withColumns(
        {field.name: field.clean(field.name) for field in feed.fields}
    )


def validate_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Clean each row and add its ``rejection_reason``, which is null for valid rows."""
    return with_rejection_reason(clean_records(bronze, feed), feed.rules)


def with_dedup_key(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Add the trimmed ID as a non-null deduplication key; all missing IDs share the empty string."""
    return bronze.withColumn(DEDUP_KEY, expr(f"coalesce(trim({feed.key}), '')"))


def deduplicate_arrivals(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest bronze row for each ID, valid or not, with its deduplication key."""
    keyed = with_dedup_key(bronze, feed)
    id_column = feed.key
    # Blank out IDs that equal their deduplication key to avoid shuffling the same value twice.
    compacted = keyed.withColumn(
        id_column, expr(f"if({id_column} = {DEDUP_KEY}, '', {id_column})")
    )
    deduplicated = (
        deduplicate_by_key(
            pack_text_columns(compacted, feed.columns), [DEDUP_KEY], ARRIVAL_ORDER
        )
        .transform(unpacked, feed.columns)
        .withColumn(id_column, expr(f"if({id_column} = '', {DEDUP_KEY}, {id_column})"))
        .select(keyed.columns)
    )
    # The hash is incompressible and larger than the fields it covers. Recomputing it keeps it
    # out of both the scan and the shuffle.
    return deduplicated.withColumn("_record_hash", record_hash(feed))


def build_silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Build the silver table from a feed's full history."""
    return filter_accepted(
        validate_records(deduplicate_arrivals(bronze, feed), feed)
    ).drop(DEDUP_KEY)


def with_attributes(
    df: DataFrame, silver: DataFrame, feed: Feed, *columns: str
) -> DataFrame:
    """Left-join merchant or user attributes, leaving nulls for IDs missing from silver.

    The ID format bounds silver's row count and validation bounds the width of codes and dates, so
    those columns are broadcast, which avoids skew from hot merchant or user keys. Names are
    unbounded in length: join them after aggregating, and the planner picks a join strategy from
    their measured size.
    """
    narrow_columns = {field.name for field in feed.fields if field.narrow}
    max_rows = feed.possible_ids if narrow_columns.issuperset(columns) else None
    attributes = broadcast_if_fits(silver.select(feed.key, *columns), max_rows)
    return df.join(attributes, feed.key, "left")
