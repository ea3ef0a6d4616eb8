"""User fraud signals: transaction velocity spikes and groups of linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    unix_date,
)

from tillwatch.feeds import USERS
from tillwatch.functions.arithmetic import rate
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import broadcast_if_fits, salt
from tillwatch.plans.measures import as_measures, sum_columns
from tillwatch.storage.scratch import materialize

HISTORY_DAYS = 30
LINKING_FIELDS = ("document_id", "email", "phone")


def build_velocity_alerts(
    transactions: DataFrame, min_transactions: int = 5, spike_factor: int = 5
) -> DataFrame:
    """Flag days when a user's count is at least ``spike_factor`` times their prior 30-day average."""
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    daily_count = col("transaction_count")
    return (
        as_measures(transactions)
        .groupBy("user_id", "transaction_date")
        .agg(
            *sum_columns("transaction_count", "rejected_count"),
            count_distinct("merchant_id").alias("merchant_count"),
        )
        .select(
            "user_id",
            "transaction_date",
            "transaction_count",
            coalesce(F.sum(daily_count).over(lookback_window), lit(0)).alias(
                "previous_30d_count"
            ),
            "rejected_count",
            "merchant_count",
        )
        .filter(daily_count >= min_transactions)
        .filter(daily_count * HISTORY_DAYS >= col("previous_30d_count") * spike_factor)
    )


def _build_identity_edges(users: DataFrame) -> DataFrame:
    """Connect users that share an identifier with O(n) ``a``-``b`` edges instead of O(n^2) pairs.

    Placeholder values can be heavily skewed. Each user is linked to the minimum user ID in their
    salt bucket, and only those minimums go to a single task to be linked to the overall minimum.
    """

    def link_to_min_user(df: DataFrame, *extra_keys: Column) -> DataFrame:
        identifier_window = Window.partitionBy("field", "value", *extra_keys)
        return df.withColumn("b", F.min("a").over(identifier_window))

    identifiers = users.unpivot(
        col("user_id").alias("a"), list(LINKING_FIELDS), "field", "value"
    )
    bucket_edges = link_to_min_user(identifiers, salt("a"))
    return bucket_edges.union(link_to_min_user(bucket_edges.filter("a = b"))).select(
        "a", "b"
    )


def find_linked_accounts(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group users into connected components linked by a shared document ID, email or phone."""
    users = materialize(users.select("user_id", *LINKING_FIELDS))
    components = connected_components(
        _build_identity_edges(users), USERS.possible_ids
    ).toDF("user_id", "ring")
    members = materialize(
        users.join(components, "user_id", "left").selectExpr(
            "user_id", "coalesce(ring, user_id) AS group_id"
        )
    )
    by_user = as_measures(transactions).groupBy("user_id")
    activity = by_user.agg(*sum_columns("transaction_count", "reversal_count"))
    groups = (
        members.join(activity, "user_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            expr("coalesce(sum(transaction_count), 0) AS group_transactions"),
            expr("coalesce(sum(reversal_count), 0) AS group_reversals"),
        )
    )
    return members.join(
        broadcast_if_fits(groups, USERS.possible_ids), "group_id"
    ).select(
        "user_id",
        *groups.columns,
        rate("group_reversals", "group_transactions").alias("group_reversal_rate"),
    )
