"""Data retention: identify dormant users and mask their personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    to_date,
    trim,
    when,
)

from tillwatch.feeds import USERS
from tillwatch.functions.clock import timestamp_literal
from tillwatch.functions.json_text import to_compact_json
from tillwatch.plans.access import MASK, PERSONAL_COLUMNS
from tillwatch.plans.bronze import LINEAGE_COLUMNS


def user_field(df: DataFrame, name: str) -> Column:
    """Return a user field from its own column, or from ``raw_record`` in a quarantine table."""
    json_field = get_json_object("raw_record", f"$.{name}")
    return (json_field if "raw_record" in df.columns else col(name)).alias(name)


def user_key(df: DataFrame) -> Column:
    """Return the trimmed user ID, valid or not, or an empty string if it is missing.

    The result is null for quarantined records from other feeds.
    """
    key = coalesce(trim(user_field(df, USERS.key)), lit(""))
    return (
        when(col("source_name") == USERS.name, key)
        if "raw_record" in df.columns
        else key
    )


def dormant_users(
    bronze_users: DataFrame, transactions: DataFrame, cutoff: str
) -> DataFrame:
    """Return each ``user_key`` that first landed before the cutoff date with no transactions since."""
    existing = bronze_users.filter(col("landed_at") < timestamp_literal(cutoff))
    active = transactions.filter(col("transaction_date") >= to_date(lit(cutoff)))
    key_dfs = [
        df.select(user_key(df).alias("user_key")).distinct()
        for df in (existing, active)
    ]
    return key_dfs[0].join(key_dfs[1], "user_key", "anti")


def masked_columns(df: DataFrame) -> dict[str, Column]:
    """Return a masking expression for each column that contains personal data."""
    masks = {name: lit(MASK).alias(name) for name in PERSONAL_COLUMNS}
    if "raw_record" not in df.columns:
        return masks
    fields = [
        masks.get(name, user_field(df, name))
        for name in (*USERS.columns, *LINEAGE_COLUMNS)
    ]
    return {"raw_record": to_compact_json(*fields)}
