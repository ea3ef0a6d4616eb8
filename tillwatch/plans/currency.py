"""Score amounts in US dollars, since a single threshold is not comparable across six currencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tillwatch.functions.cleaning import upper_code
from tillwatch.operators.history import join_as_of
from tillwatch.plans import gold
from tillwatch.storage.scratch import materialize

DOLLAR = "USD"


def with_daily_rates(currency_dates: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add the latest positive exchange rate for each ``currency`` as of ``transaction_date``.

    Within a day, the last published quote is used, with ties broken by the highest rate. The rate
    is always 1 for USD, and otherwise null if no quote is available.
    """
    quotes = (
        exchange_rates.filter("units_per_usd > 0")
        .groupBy(
            upper_code("currency").alias("currency"), col("rate_date").alias("from_day")
        )
        .agg(
            F.max(struct("published_at", "units_per_usd"))["units_per_usd"].alias(
                "rate"
            )
        )
    )
    rate_expr = f"if(currency = '{DOLLAR}', 1, version.rate)"
    return join_as_of(
        currency_dates, quotes, "currency", "transaction_date"
    ).selectExpr(
        *currency_dates.columns, f"cast({rate_expr} AS decimal(18,6)) AS units_per_usd"
    )


def _to_usd(amount: str, divisor: str = "1") -> Column:
    """Convert ``amount / divisor`` to USD, using integer arithmetic to round exactly once."""
    numerator = (
        f"cast(cast({amount} * 100 AS decimal(31,0)) * 1000000 AS decimal(36,0))"
    )
    denominator = f"cast(cast(units_per_usd * 1000000 AS bigint) * 1BD * {divisor} AS decimal(34,0))"
    half_up_numerator = f"(2 * {numerator} + {denominator})"
    cents = f"({half_up_numerator} - {half_up_numerator} % (2 * {denominator})) / (2 * {denominator})"
    return expr(f"cast({cents} / 100 AS decimal(38,2))")


def convert_kpis_to_usd(kpis: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Recompute the risk scores and anomaly reasons of stored KPIs using mean amounts in USD.

    Rates are looked up once per currency and day, then materialized so that the join is planned
    from their actual size.
    """
    join_keys = ["currency", "transaction_date"]
    rates = materialize(
        with_daily_rates(kpis.select(join_keys).distinct(), exchange_rates)
    )
    passthrough_columns = kpis.columns[: kpis.columns.index("amount_risk_factor")]
    usd_kpis = kpis.join(rates, join_keys).select(
        *passthrough_columns,
        col("calculated_risk_level").alias("local_risk_level"),
        "units_per_usd",
        _to_usd("total_amount").alias("total_amount_usd"),
        _to_usd("total_amount", "transaction_count").alias("avg_amount_usd"),
    )
    reason = coalesce(gold.anomaly_reason("avg_amount_usd"), lit("normal"))
    return gold.with_risk(usd_kpis, "avg_amount_usd").withColumn(
        "anomaly_reason", reason
    )
