"""Star schema: four dimensions, one fact table, two aggregates and the dashboard report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    date_format,
    dayofmonth,
    dayofweek,
    element_at,
    expr,
    lit,
    map_from_arrays,
    month,
    quarter,
    struct,
    try_element_at,
    weekofyear,
    year,
)

from tillwatch.feeds import MERCHANTS, USERS
from tillwatch.functions.arithmetic import (
    divide_half_up,
    from_basis_points,
    mean_amount,
    rate,
    to_basis_points,
)
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.plans import measures
from tillwatch.plans.gold import MERCHANT_ATTRIBUTES
from tillwatch.plans.silver import with_attributes
from tillwatch.vocabulary import CHANNELS

STAMP = "mv_created_at"
FACT_GRAIN = ("date_id", "merchant_id", "user_id", "channel", "currency")

# Channel display labels for dashboards.
CHANNEL_DESCRIPTIONS = {
    "web": "Canal Web",
    "app": "Aplicacion movil",
    "pos": "POS fisico",
}
UNKNOWN_CHANNEL = "Canal desconocido"
NO_CHANNEL = "sin_canal"

# Additive components of the means over fact rows: row count, sum of mean amounts, sum of scores.
_MEAN_COMPONENTS = ("facts", "summed_means", "summed_points")


def _channel_description() -> Column:
    labels = map_from_arrays(
        lit(list(CHANNEL_DESCRIPTIONS)), lit(list(CHANNEL_DESCRIPTIONS.values()))
    )
    description = coalesce(try_element_at(labels, "channel"), lit(UNKNOWN_CHANNEL))
    return description.alias("channel_description")


def _calendar_columns() -> dict[str, Column]:
    return {
        "year": year("date_id"),
        "quarter": quarter("date_id"),
        "month": month("date_id"),
        "month_name": date_format("date_id", "MMMM"),
        "week_of_year": weekofyear("date_id"),
        "day": dayofmonth("date_id"),
        "day_of_week": dayofweek("date_id"),
        "day_name": date_format("date_id", "EEEE"),
    }


def _volume_aggregates() -> list[Column]:
    total = F.sum("total_amount").cast("decimal(38,2)").alias("total_amount")
    return [*measures.sum_columns("transaction_count", "reversal_count"), total]


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Build the merchant dimension, with one row per silver merchant."""
    return merchants.select(*MERCHANTS.columns).withColumnRenamed(
        "status", "merchant_status"
    )


def aggregate_usage(
    transactions: DataFrame, previous_usage: DataFrame | None = None
) -> DataFrame:
    """Count transactions as ``uses`` per user and channel and, in separate rows, per date.

    These counts are the only transaction data the dimensions need. To update them incrementally,
    pass the previous result as ``previous_usage`` along with only the new transactions.
    """
    group_keys = ("user_id", "channel", "transaction_date")
    stack_sql = f"stack(2, user_id, channel, NULL, NULL, NULL, transaction_date) AS ({', '.join(group_keys)})"
    usage = transactions.selectExpr(stack_sql, "1L AS uses")
    if previous_usage is not None:
        usage = usage.unionByName(previous_usage)
    return usage.groupBy(*group_keys).agg(*measures.sum_columns("uses"))


def dim_user(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the user dimension, with one row per silver user and their most used channel.

    Ties are broken alphabetically. Here and in the channel and date dimensions, ``activity`` is
    either the transactions or the output of :func:`aggregate_usage`.
    """
    channels = sorted(CHANNELS)
    weight = "uses" if "uses" in activity.columns else "1"
    counts = array(
        *[expr(f"sum(if(channel = '{channel}', {weight}, 0))") for channel in channels]
    )
    top_channel_index = array_position(counts, array_max(counts)).cast("int")
    preferences = activity.groupBy("user_id").agg(
        element_at(lit(channels), top_channel_index).alias("preferred_channel")
    )
    return (
        users.select(*USERS.columns)
        .join(preferences, "user_id", "left")
        .fillna({"preferred_channel": NO_CHANNEL})
    )


def dim_channel(activity: DataFrame) -> DataFrame:
    """Build the channel dimension from the channels in use, with their display labels."""
    return (
        activity.select("channel")
        .distinct()
        .dropna()
        .select("channel", _channel_description())
    )


def dim_date(activity: DataFrame) -> DataFrame:
    """Build the date dimension from transaction dates. Weeks are ISO weeks, and Sunday is day 1."""
    dates = activity.selectExpr("transaction_date AS date_id").distinct().dropna()
    return dates.withColumns(_calendar_columns())


def fact_measures(transactions: DataFrame) -> DataFrame:
    """Return the grain columns and additive measures for each transaction.

    The result can replace the fact table in queries that only need sums.
    """
    measures_df = measures.as_measures(transactions).withColumnRenamed(
        "transaction_date", "date_id"
    )
    return measures_df.select(*FACT_GRAIN, *measures.ADDITIVE)


def _score_facts(totals: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add derived measures and the risk score.

    Unlike in gold, the score is computed from unrounded rates and rounded only once.
    """
    score = measures.risk_score(
        reversals=col("reversal_count"),
        rejections=col("rejected_count"),
        out_of=col("transaction_count"),
        factor=measures.amount_risk_factor(
            mean_amount("total_amount", "transaction_count")
        ),
    )
    return measures.with_derived(totals).select(
        *FACT_GRAIN,
        *measures.ADDITIVE,
        *measures.DERIVED,
        score.alias("risk_score"),
        *extra_columns,
    )


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Compute counts, amounts and risk score per day, merchant, user, channel and currency."""
    return _score_facts(measures.roll_up(fact_measures(transactions), FACT_GRAIN))


def compute_fact_upserts(fact: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Compute the fact rows to upsert for new transactions, each marked 'insert' or 'update'.

    New measures are added to the stored totals, so earlier transactions are not rescanned.
    """
    new_measures = fact_measures(new_transactions)
    increment = measures.roll_up(new_measures, FACT_GRAIN)
    stored_totals = prefilter_by_keys(fact, new_measures, FACT_GRAIN).select(
        *FACT_GRAIN, struct(*measures.ADDITIVE).alias("stored")
    )
    totals = increment.join(stored_totals, list(FACT_GRAIN), "left").withColumns(
        {
            name: expr(f"{name} + coalesce(stored.{name}, 0)")
            for name in measures.ADDITIVE
        }
    )
    return _score_facts(
        totals, expr("if(stored IS NULL, 'insert', 'update') AS change_type")
    )


def merchant_days(fact: DataFrame) -> DataFrame:
    """Roll up the fact table across users, keeping everything the two aggregates need."""
    grain = ("date_id", "merchant_id", "channel", "currency")
    return measures.roll_up(
        _with_mean_components(fact), grain, *measures.sum_columns(*_MEAN_COMPONENTS)
    )


def _with_mean_components(fact: DataFrame) -> DataFrame:
    components = (
        lit(1).cast("bigint"),
        col("avg_amount"),
        to_basis_points("risk_score"),
    )
    return (
        fact
        if "facts" in fact.columns
        else fact.withColumns(dict(zip(_MEAN_COMPONENTS, components)))
    )


def aggregate_risk_by_merchant_channel(
    fact: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate all-time risk per merchant and channel. Both means weight fact rows equally.

    Here and in :func:`compute_daily_reversal_rate`, ``fact`` can also be the output of
    :func:`merchant_days`.
    """
    grain = ("merchant_id", "channel")
    totals = measures.roll_up(
        _with_mean_components(fact), grain, *measures.sum_columns(*_MEAN_COMPONENTS)
    )
    return with_attributes(totals, merchants, MERCHANTS, *MERCHANT_ATTRIBUTES).select(
        "merchant_id",
        *MERCHANT_ATTRIBUTES,
        "channel",
        *measures.COUNTS_EXCEPT_PENDING,
        "total_amount",
        mean_amount("summed_means", "facts").cast("decimal(20,2)").alias("avg_amount"),
        rate("reversal_count", "transaction_count").alias("reversal_rate"),
        rate("rejected_count", "transaction_count").alias("rejected_rate"),
        from_basis_points(divide_half_up(col("summed_points"), col("facts"))).alias(
            "avg_risk_score"
        ),
        measures.risk_level(expr("summed_points div facts")).alias(
            "calculated_risk_level"
        ),
    )


def compute_daily_reversal_rate(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the reversal rate per day, merchant country, channel and currency."""
    return (
        with_attributes(fact, merchants, MERCHANTS, "country")
        .groupBy("date_id", "country", "channel", "currency")
        .agg(*_volume_aggregates())
        .withColumn("reversal_rate", rate("reversal_count", "transaction_count"))
    )


def build_monthly_report(
    fact: DataFrame, merchants: DataFrame, users: DataFrame
) -> DataFrame:
    """Report monthly volume and reversals by merchant country, user segment, channel and currency.

    Date and channel attributes are derived from their keys, so those dimensions need no join.
    """
    with_country = with_attributes(fact, merchants, MERCHANTS, "country")
    return (
        with_attributes(with_country, users, USERS, "segment")
        .withColumns(_calendar_columns())
        .groupBy(
            "year", "month", "country", "segment", _channel_description(), "currency"
        )
        .agg(
            *_volume_aggregates(),
            count_distinct("user_id").alias("active_users"),
            count_distinct("merchant_id").alias("active_merchants"),
        )
        .withColumn("reversal_rate", rate("reversal_count", "transaction_count"))
    )
