"""Recover the profile changes and settlements that silver drops when deduplicating by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_date,
    when,
)

from tillwatch import vocabulary as words
from tillwatch.feeds import TRANSACTIONS, USERS, Feed
from tillwatch.functions.clock import seconds_between
from tillwatch.operators.history import join_as_of, versions
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.quality import filter_accepted
from tillwatch.plans.bronze import ARRIVAL_ORDER
from tillwatch.plans.merchant_risk import watchlist_reason
from tillwatch.plans.silver import (
    DEDUP_KEY,
    validate_records,
    clean_records,
    with_dedup_key,
)

CONTACT_FIELDS = ("email", "phone")


def build_profile_history(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Build the SCD Type 2 history of each merchant or user.

    Each valid record that differs from the previous one starts a new version. Version 1 is the
    row in silver, unless an invalid first arrival kept the ID out of silver.
    """
    return versions(
        filter_accepted(validate_records(bronze, feed)),
        feed.key,
        ARRIVAL_ORDER,
        feed.columns[1:],
    )


def _aggregate_approved_by_day(transactions: DataFrame, key_column: str) -> DataFrame:
    return (
        transactions.filter(col("status") == words.APPROVED)
        .groupBy(key_column, "transaction_date", "currency")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount").cast("decimal(29,2)").alias("total_amount"),
        )
    )


def compute_missed_watchlist_exposure(
    transactions: DataFrame, merchants: DataFrame, merchant_history: DataFrame
) -> DataFrame:
    """Return approved totals for days when a merchant was watchlisted in history but not in silver.

    Transactions have no time of day, so a listing applies to every day it overlaps, and the day's
    last listing is reported. Merchants missing from silver raise no alerts either, so they are
    included; ``known_to_silver`` distinguishes them.
    """
    daily_totals = _aggregate_approved_by_day(transactions, "merchant_id")
    listing = struct("alert_reason", "valid_from", "valid_to")
    listings = (
        merchant_history.select("*", watchlist_reason())
        .filter("alert_reason IS NOT NULL")
        .groupBy("merchant_id", to_date("valid_from").alias("from_day"))
        .agg(max_by(listing, "version_no").alias("last"))
        .select("merchant_id", "from_day", "last.*")
    )
    silver_merchants = merchants.select(
        "merchant_id", watchlist_reason(), lit(True).alias("is_known")
    )
    return (
        join_as_of(daily_totals, listings, "merchant_id", "transaction_date")
        .filter(
            "version IS NOT NULL AND coalesce(transaction_date < version.valid_to, true)"
        )
        .join(silver_merchants, "merchant_id", "left")
        .filter("alert_reason IS NULL")
        .selectExpr(
            *daily_totals.columns,
            "version.alert_reason",
            "version.valid_from AS listed_at",
            "is_known IS NOT NULL AS known_to_silver",
        )
    )


def _find_contact_changes(bronze_users: DataFrame) -> DataFrame:
    """Return the contact fields that valid records set to a new value, per user and day.

    Neither a user's initial values nor a return to a previously seen value counts as a change.
    """
    field_window = Window.partitionBy("user_id", "field").orderBy("from_day")
    return (
        filter_accepted(validate_records(bronze_users, USERS))
        .unpivot(["user_id", "landed_at"], list(CONTACT_FIELDS), "field", "value")
        .groupBy("user_id", "field", "value")
        .agg(to_date(F.min("landed_at")).alias("from_day"))
        .groupBy("user_id", "field", "from_day")
        .count()
        .withColumn("values_so_far", F.sum("count").over(field_window))
        .filter("values_so_far > 1")
        .groupBy("user_id", "from_day")
        .agg(array_join(sort_array(collect_list("field")), ",").alias("changed_fields"))
    )


def find_withdrawals_after_contact_change(
    transactions: DataFrame, bronze_users: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return approved withdrawal totals on or shortly after the day of an email or phone change.

    This pattern can indicate account takeover. The result lists the fields changed on the latest
    such day but not their values, so it needs no masking.
    """
    withdrawals = transactions.filter(col("transaction_type") == words.WITHDRAWAL)
    daily_totals = _aggregate_approved_by_day(withdrawals, "user_id")
    return (
        join_as_of(
            daily_totals,
            _find_contact_changes(bronze_users),
            "user_id",
            "transaction_date",
        )
        .selectExpr(
            *daily_totals.columns,
            "version.changed_fields",
            "datediff(transaction_date, version.from_day) AS days_since_change",
        )
        .filter(col("days_since_change") <= within_days)
    )


def resolve_pending_outcomes(bronze: DataFrame) -> DataFrame:
    """Return each transaction that is pending in silver, with its first valid later settlement.

    Until one arrives, ``outcome`` is 'pendiente' and ``settled_at`` is null. The aggregation is
    sort-based, so its input is prefiltered to IDs that may have been pending at some point.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    is_valid = isnull("rejection_reason")
    is_pending = col("status") == words.PENDING
    initial_record = struct(
        "merchant_id", "currency", "amount", expr("landed_at AS pending_since")
    )
    settlement = struct("status", "landed_at")
    keyed_bronze = with_dedup_key(bronze, TRANSACTIONS)
    candidates = prefilter_by_keys(
        keyed_bronze,
        clean_records(keyed_bronze, TRANSACTIONS).filter(is_pending),
        [DEDUP_KEY],
    )
    return (
        validate_records(candidates, TRANSACTIONS)
        .groupBy("transaction_id")
        .agg(
            min_by(when(is_valid & is_pending, initial_record), arrival_order).alias(
                "opening"
            ),
            min_by(settlement, when(is_valid & ~is_pending, arrival_order)).alias(
                "decision"
            ),
        )
        .filter("opening IS NOT NULL")
        .select(
            "transaction_id",
            "opening.*",
            coalesce("decision.status", lit(words.PENDING)).alias("outcome"),
            col("decision.landed_at").alias("settled_at"),
        )
        .withColumn(
            "seconds_pending", seconds_between(col("pending_since"), col("settled_at"))
        )
    )
