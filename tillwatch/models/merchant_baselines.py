"""Per-merchant baselines and daily anomaly scores.

A series is one merchant's daily KPI rows in one channel and currency. Each day is compared with a
baseline built from the preceding days of its series. The shorter that history, the more the
baseline shrinks towards the peer group: merchants of the same category, channel and currency.
Later days never change a score. Every signal is a z-score, so signals are comparable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    greatest,
    lit,
    log,
    row_number,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from tillwatch.plans.gold import KPI_GRAIN, with_anomaly_flag
from tillwatch.storage.scratch import materialize

_SERIES_KEY = ("merchant_id", "channel", "currency")
_PEER_GROUP_KEY = ("peer_category", "channel", "currency")

# Levels vary multiplicatively and are compared on a log scale. Event counts are compared as rates.
_LEVELS = {"volume": "transaction_count", "amount": "avg_amount"}
_RATES = {"reversals": "reversal_count", "rejections": "rejected_count"}
_COUNTS = ("transaction_count", *_RATES.values())

# Weight of the peer prior: in transactions for rates, and in days for day-to-day variances.
_PRIOR_TRANSACTIONS = 50
_PRIOR_DAYS = 10
# Minimum history a peer group needs to estimate the typical variance of its merchants.
_MIN_PEER_DAYS = 7
# Variance floor on the log scale, so that a tiny change in a constant series is not an anomaly.
_MIN_VARIANCE = 0.1


def _sum_preceding_days(value: Column | str, partition_cols: Sequence[str]) -> Column:
    """Sum the value over the partition's preceding days. Assumes one row per partition and day."""
    window = Window.partitionBy(*partition_cols).orderBy("transaction_date")
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_series_history(daily_df: DataFrame) -> DataFrame:
    metrics = {"days": lit(1), **{name: F.col(name) for name in (*_COUNTS, *_LEVELS)}}
    metrics |= {f"{level}_squares": F.col(level) ** 2 for level in _LEVELS}
    return daily_df.withColumns(
        {
            f"past_{name}": _sum_preceding_days(col, _SERIES_KEY)
            for name, col in metrics.items()
        }
    )


def _compute_peer_baselines(daily_df: DataFrame) -> DataFrame:
    """Compute historical rates, level means and between/within variances per peer group and day.

    Each row contributes the change in its series' mean and sum of squared deviations (Welford's
    update), so running sums give the baselines as of the start of each day.
    """
    deltas = {
        "series": "int(past_days = 0)",
        "days": "1",
        **{name: name for name in _COUNTS},
    }
    baseline_exprs = [
        f"({col} + 0.5) / (transaction_count + 1D) AS peer_{name}"
        for name, col in _RATES.items()
    ]
    for level in _LEVELS:
        old_mean = f"(past_{level} / greatest(past_days, 1))"
        new_mean = f"((past_{level} + {level}) / (past_days + 1))"
        deltas |= {
            f"{level}_means": f"{new_mean} - {old_mean}",
            f"{level}_squared_means": f"pow({new_mean}, 2) - pow({old_mean}, 2)",
            f"{level}_scatter": f"({level} - {old_mean}) * ({level} - {new_mean})",
        }
        between_var = f"{level}_squared_means / series - pow({level}_means / series, 2)"
        within_var = f"try_divide({level}_scatter, days - series)"
        baseline_exprs += [
            f"{level}_means / series AS peer_{level}",
            f"greatest({between_var}, {_MIN_VARIANCE}) AS {level}_between",
            f"greatest({within_var}, {_MIN_VARIANCE}) AS {level}_within",
        ]
    return (
        daily_df.groupBy(*_PEER_GROUP_KEY, "transaction_date")
        .agg(*[expr(f"sum({delta}) AS {name}") for name, delta in deltas.items()])
        .withColumns(
            {name: _sum_preceding_days(name, _PEER_GROUP_KEY) for name in deltas}
        )
        .filter(F.col("days") >= _MIN_PEER_DAYS)
        .selectExpr(*_PEER_GROUP_KEY, "transaction_date", *baseline_exprs)
    )


def _level_baseline(level: str) -> dict[str, Column]:
    """Return the empirical Bayes estimate of a level and its predictive variance for one day."""
    between_var = F.col(f"{level}_between")
    within_var = F.col(f"{level}_within")
    days = F.col("past_days")
    total = F.col(f"past_{level}")
    sum_sq_dev = F.col(f"past_{level}_squares") - total * total / greatest(days, lit(1))
    series_var = (sum_sq_dev + within_var * _PRIOR_DAYS) / (
        greatest(days - 1, lit(0)) + _PRIOR_DAYS
    )
    precision = days / within_var + 1 / between_var
    return {
        f"usual_{level}": (total / within_var + F.col(f"peer_{level}") / between_var)
        / precision,
        f"{level}_variance": greatest(series_var, lit(_MIN_VARIANCE)) + 1 / precision,
    }


def _baseline_rate(name: str) -> Column:
    events = F.col(f"past_{_RATES[name]}") + F.col(f"peer_{name}") * _PRIOR_TRANSACTIONS
    return events / (F.col("past_transaction_count") + _PRIOR_TRANSACTIONS)


def _rate_deviance_residual(name: str) -> Column:
    """Return the binomial deviance residual, which stays reliable for small transaction counts."""
    trials = F.col("transaction_count")
    events = F.col(_RATES[name])
    expected = trials * F.col(f"usual_{name}")

    def deviance(observed: Column, fitted: Column) -> Column:
        return when(observed > 0, observed * log(observed / fitted) * 2).otherwise(0)

    total = deviance(events, expected) + deviance(trials - events, trials - expected)
    return signum(events - expected) * sqrt(F.abs(total))


def score_daily_anomalies(kpis: DataFrame) -> DataFrame:
    """Return the KPI rows with their baselines, an ``anomaly_score`` and its ``main_signal``.

    The score is the Euclidean norm of the positive z-scores. The first days of a peer group have
    too little history to be scored and are dropped.
    """
    observed_df = with_anomaly_flag(kpis).select(
        *KPI_GRAIN,
        coalesce("category", lit("")).alias("peer_category"),
        *_LEVELS.values(),
        *_RATES.values(),
        *[log(measure).alias(level) for level, measure in _LEVELS.items()],
        "reversal_rate",
        "rejected_rate",
        "is_anomaly_candidate",
    )
    daily_df = materialize(_with_series_history(observed_df))
    baselines = {f"usual_{name}": _baseline_rate(name) for name in _RATES}
    z_scores = {name: _rate_deviance_residual(name) for name in _RATES}
    for level in _LEVELS:
        baselines |= _level_baseline(level)
        z_scores[level] = expr(f"({level} - usual_{level}) / sqrt({level}_variance)")
    sum_of_squares = " + ".join(f"pow(greatest({name}_z, 0), 2)" for name in z_scores)
    signal_structs = ", ".join(
        f"struct({name}_z AS z, '{name}' AS name)" for name in z_scores
    )

    return (
        daily_df.join(
            _compute_peer_baselines(daily_df), [*_PEER_GROUP_KEY, "transaction_date"]
        )
        .withColumns(baselines)
        .withColumns({f"{name}_z": z_score for name, z_score in z_scores.items()})
        .selectExpr(
            *KPI_GRAIN,
            "transaction_count",
            "exp(usual_volume) AS usual_transaction_count",
            "avg_amount",
            "exp(usual_amount) AS usual_avg_amount",
            "reversal_rate",
            "usual_reversals AS usual_reversal_rate",
            "rejected_rate",
            "usual_rejections AS usual_rejected_rate",
            f"greatest({signal_structs}).name AS main_signal",
            f"round(sqrt({sum_of_squares}), 4) AS anomaly_score",
            "is_anomaly_candidate",
        )
    )


def rank_unflagged_anomalies(kpis: DataFrame, min_score: float = 3.5) -> DataFrame:
    """Return the anomalous KPI rows that no fixed threshold flags, ranked within each date."""
    rank_window = Window.partitionBy("transaction_date").orderBy(
        desc("anomaly_score"), *_SERIES_KEY
    )
    return (
        score_daily_anomalies(kpis)
        .filter(~F.col("is_anomaly_candidate") & (F.col("anomaly_score") >= min_score))
        .drop("is_anomaly_candidate")
        .withColumn("daily_rank", row_number().over(rank_window))
    )
