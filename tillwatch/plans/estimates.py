"""Approximate distinct counts and quantiles using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
)

from tillwatch.feeds import MERCHANTS, Feed
from tillwatch.functions.cleaning import AMOUNT_TYPE
from tillwatch.plans.silver import with_attributes
from tillwatch.vocabulary import PAYMENT

# 2^14 HyperLogLog registers: a standard error of 0.8%, and negligible error for small sets.
_HLL_LOG_REGISTERS = 14
# KLL accuracy: a rank error below 0.02% at 99% confidence.
_KLL_K = 16384

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_merchant_users(transactions: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct users per month and for all time (period 'all').

    Transactions are sketched once, by month; the all-time estimate merges those sketches.
    """
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        transactions.groupBy(
            "merchant_id", trunc("transaction_date", "month").alias("month")
        )
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("users"),
        )
        .withColumn("period", explode(periods))
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Estimate payment amount quantiles per currency and merchant category.

    The sketch stores integer cents, so every estimate is an observed amount. The built-in
    ``percentile_approx`` converts to doubles, which lose precision for the largest amounts.
    """
    payments = transactions.filter(col("transaction_type") == PAYMENT)

    def get_quantile(rank: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("cents", lit(rank))
        return (cents.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)

    return (
        with_attributes(payments, merchants, MERCHANTS, "category")
        .groupBy("currency", "category")
        .agg(
            count("*").alias("payment_count"),
            kll_sketch_agg_bigint(expr("bigint(amount * 100)"), _KLL_K).alias("cents"),
        )
        .withColumns({name: get_quantile(rank) for name, rank in QUANTILES.items()})
        .drop("cents")
    )


def field_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile each field's nulls, blanks, max length and approximate distinct count in one scan."""
    # The sketch skips empty strings, so hash first to count them as a distinct value.
    profile_template = """struct(
        '{0}' AS field_name,
        count(*) AS row_count,
        count(*) - count({0}) AS null_count,
        count_if(trim({0}) = '') AS blank_count,
        max(length({0})) AS max_length,
        hll_sketch_estimate(hll_sketch_agg(nvl2({0}, xxhash64({0}), NULL), {1})) AS approx_distinct
    )"""
    profiles = [
        expr(profile_template.format(column, _HLL_LOG_REGISTERS))
        for column in feed.columns
    ]
    return raw.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
