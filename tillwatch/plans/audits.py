"""Data quality audits that reconcile delivered records and detect possible errors in silver.

Per-ID comparisons aggregate first, so that a hot key (an ID delivered millions of times, or the
null ID) reaches the shuffle as only a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    first,
    inline,
    isnotnull,
    isnull,
    min_by,
    row_number,
    sqrt,
    struct,
    to_date,
    when,
)

from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.functions.arithmetic import rate
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.operators.joins import broadcast_if_fits
from tillwatch.operators.quality import aggregate_rule_results
from tillwatch.plans import silver
from tillwatch.plans.bronze import ARRIVAL_ORDER, record_locator_columns
from tillwatch.plans.measures import sum_columns
from tillwatch.storage.scratch import materialize

# Formats that are misparsed when an amount is stripped to digits, decimal points and minus signs.
SUSPICIOUS_AMOUNTS = {
    "decimal_comma": r",\d\d?\D*\z",
    "exponent": r"\d[eE]\d",
    "leading_dot": r"\A\D*\.",
    "parentheses": r"\(",
}

# A transaction is late if it lands at least this many days after its transaction date.
LATE_AFTER_DAYS = 2


def expectation_metrics(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count the records that pass and fail each rule, using only each ID's first arrival."""
    return (
        silver.validate_records(silver.deduplicate_arrivals(bronze, feed), feed)
        .agg(aggregate_rule_results(feed.rules, feed.name).alias("results"))
        .select(inline("results"))
        .selectExpr("name AS rule_name", "passed_records", "failed_records")
    )


def layer_reconciliation(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count each landing day's records by outcome: accepted, quarantined, duplicate or shadowed.

    A shadowed record is valid, but excluded from silver because its ID's first arrival was invalid.
    """
    daily_key_counts = (
        silver.validate_records(silver.with_dedup_key(bronze, feed), feed)
        .withColumn("valid", isnull("rejection_reason"))
        .groupBy(silver.DEDUP_KEY, to_date("landed_at").alias("landing_date"))
        .agg(
            count("*").alias("bronze_rows"),
            count_if("valid").alias("valid_rows"),
            min_by("valid", struct(*ARRIVAL_ORDER)).alias("opens_valid"),
        )
    )
    key_window = Window.partitionBy(silver.DEDUP_KEY).orderBy("landing_date")
    outcome_exprs = {
        "silver_rows": "int(id_accepted AND is_first_day)",
        "quarantined_rows": "bronze_rows - valid_rows",
        "duplicate_rows": "if(id_accepted, valid_rows - int(is_first_day), 0)",
        "shadowed_rows": "if(id_accepted, 0, valid_rows)",
    }
    return (
        daily_key_counts.withColumns(
            {
                "id_accepted": first("opens_valid").over(key_window),
                "is_first_day": row_number().over(key_window) == 1,
            }
        )
        .withColumns({name: F.expr(expr) for name, expr in outcome_exprs.items()})
        .groupBy("landing_date")
        .agg(*sum_columns("bronze_rows", *outcome_exprs))
    )


def find_shadowed_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest valid record for each ID whose first arrival was invalid."""
    arrival_order = struct(*ARRIVAL_ORDER)
    is_valid = isnull("rejection_reason")
    record = struct(*feed.columns[1:], *record_locator_columns())
    return (
        silver.validate_records(bronze, feed)
        .groupBy(feed.key)
        .agg(
            min_by(record, when(is_valid, arrival_order)).alias("record"),
            min_by("rejection_reason", arrival_order).alias("blocking_reason"),
            count_if(is_valid).alias("valid_copies"),
        )
        .filter("blocking_reason IS NOT NULL AND valid_copies > 0")
        .select(feed.key, "record.*", "blocking_reason", "valid_copies")
    )


def conflicting_duplicates(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the IDs whose duplicates conflict after cleaning, with the fields that differ."""
    fields = feed.columns[1:]
    conflict_template = "min({0}) <> max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1"
    differing_fields = [
        when(F.expr(conflict_template.format(field)), field) for field in fields
    ]
    return (
        silver.clean_records(bronze, feed)
        .filter(isnotnull(feed.key))
        .groupBy(*feed.columns)
        .count()
        .groupBy(col(feed.key).alias("record_id"))
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("version_count"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter("version_count > 1")
    )


def count_redeliveries(bronze: DataFrame) -> DataFrame:
    """Count each file's records that are new, duplicated within it or first seen in another file."""
    hash_counts = bronze.groupBy("_record_hash", "_source_file").agg(
        count("*").alias("copies"), F.min("landed_at").alias("landed_at")
    )
    first_arrivals = deduplicate_by_key(
        hash_counts, ["_record_hash"], ["landed_at", "_source_file"]
    ).selectExpr(
        "_source_file",
        "0 AS record_count",
        "1 AS new_records",
        "copies - 1 AS repeated_in_file",
    )
    all_records = bronze.selectExpr(
        "_source_file", "1 AS record_count", "0 AS new_records", "0 AS repeated_in_file"
    )
    return (
        all_records.unionByName(first_arrivals)
        .groupBy(col("_source_file").alias("source_file"))
        .agg(*sum_columns("record_count", "new_records", "repeated_in_file"))
        .selectExpr(
            "*",
            "record_count - new_records - repeated_in_file AS seen_elsewhere",
            "new_records = 0 AS is_redelivery",
        )
    )


def delivery_quality(
    bronze: DataFrame, feed: Feed, deviations: float = 4.0
) -> DataFrame:
    """Return each file's rejection rate, most frequent rejection reason and baseline rate.

    The baseline is the rejection rate of the feed's other files. A file is suspect if its rejected
    count is more than ``deviations`` standard deviations above what the baseline predicts.
    """
    reason_order = when(
        isnotnull("rejection_reason"), F.expr("(-count, rejection_reason)")
    )
    file_stats = materialize(
        silver.validate_records(bronze, feed)
        .groupBy("_source_file", "rejection_reason")
        .count()
        .groupBy(col("_source_file").alias("source_file"))
        .agg(
            F.sum("count").alias("record_count"),
            F.expr("sum(nvl2(rejection_reason, count, 0)) AS rejected_records"),
            min_by("rejection_reason", reason_order).alias("main_reason"),
        )
    )
    record_count = col("record_count")
    rejected_count = col("rejected_records")
    other_record_count = file_stats.select(F.sum(record_count)).scalar() - record_count
    other_rejected_count = (
        file_stats.select(F.sum(rejected_count)).scalar() - rejected_count
    )
    # Laplace smoothing keeps the baseline usable if there are no other files or none has rejects.
    baseline_rate = (other_rejected_count + 1) / (other_record_count + 2)
    threshold = (
        record_count * baseline_rate
        + sqrt(record_count * baseline_rate * (1 - baseline_rate)) * deviations
    )
    return file_stats.withColumns(
        {
            "rejected_rate": rate(rejected_count, record_count),
            "usual_rejected_rate": rate(other_rejected_count, other_record_count),
            "is_suspect": rejected_count > threshold,
        }
    )


def find_misparsed_amounts(bronze: DataFrame) -> DataFrame:
    """Return silver transactions whose raw amount format suggests a parsing error."""
    raw_amount = col("raw_amount")
    matched_format = coalesce(
        *[
            when(raw_amount.rlike(pattern), name)
            for name, pattern in SUSPICIOUS_AMOUNTS.items()
        ]
    )
    return (
        silver.build_silver(
            bronze.withColumn("raw_amount", col("amount")), TRANSACTIONS
        )
        .select(
            "transaction_id",
            "currency",
            "raw_amount",
            "amount",
            matched_format.alias("suspicion"),
        )
        .filter("suspicion IS NOT NULL")
    )


def summarize_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Summarize silver transaction delays per landing day, and count the dates with late data."""
    delay = col("delay")
    is_late = delay >= LATE_AFTER_DAYS

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        transactions.withColumn("landing_date", to_date("landed_at"))
        .groupBy(
            "landing_date", datediff("landing_date", "transaction_date").alias("delay")
        )
        .count()
        .groupBy("landing_date")
        .agg(
            F.sum("count").alias("transaction_count"),
            sum_counts_where(delay < 0).alias("future_count"),
            sum_counts_where((delay >= 0) & ~is_late).alias("on_time_count"),
            sum_counts_where(is_late).alias("late_count"),
            count_if(is_late).alias("reopened_dates"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def _parties(
    bronze: DataFrame, feed: Feed, party_type: str, start_date_column: str
) -> DataFrame:
    """Return each well-formed ID ever delivered, with its start date if accepted into silver."""
    parties = (
        silver.validate_records(silver.deduplicate_arrivals(bronze, feed), feed)
        .filter(feed.has_valid_key)
        .selectExpr(
            feed.key,
            f"true AS {party_type}_delivered",
            f"if(rejection_reason IS NULL, {start_date_column}, NULL) AS {start_date_column}",
        )
    )
    return broadcast_if_fits(parties, feed.possible_ids)


def check_referential_integrity(
    transactions: DataFrame, bronze_merchants: DataFrame, bronze_users: DataFrame
) -> DataFrame:
    """Count daily transactions whose merchant or user is missing, rejected or not yet registered."""
    count_conditions = {
        "transaction_count": "true",
        "merchant_missing": "merchant_delivered IS NULL",
        "merchant_rejected": "merchant_delivered AND affiliation_date IS NULL",
        "before_affiliation": "affiliation_date > transaction_date",
        "user_missing": "user_delivered IS NULL",
        "user_rejected": "user_delivered AND registration_date IS NULL",
        "before_registration": "registration_date > transaction_date",
    }
    merchants = _parties(bronze_merchants, MERCHANTS, "merchant", "affiliation_date")
    users = _parties(bronze_users, USERS, "user", "registration_date")
    return (
        transactions.join(merchants, "merchant_id", "left")
        .join(users, "user_id", "left")
        .groupBy("transaction_date")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
