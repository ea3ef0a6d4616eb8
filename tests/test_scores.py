"""Test rates, scores and levels against hand-computed values, mostly at thresholds or rounding ties."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support.records import merchant, make_reversal, create_silver_df, transaction
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.plans import gold, reversals, star


def _make_daily_activity(
    spark, count, reversed_count=0, rejected_count=0, amounts=("10",)
):
    """Build one day of silver transactions for one user and merchant, cycling through `amounts`."""
    records = [
        (make_reversal(i, of=0) if i < reversed_count else transaction(i))
        | {"amount": amounts[i % len(amounts)]}
        | ({"status": "rechazado"} if i < rejected_count else {})
        for i in range(count)
    ]
    return create_silver_df(spark, TRANSACTIONS, records)


@pytest.mark.parametrize(
    ("day", "score", "level", "reason"),
    [
        ((1, 1, 0), 0.5, "medio", "high_reversal_rate"),
        ((1, 0, 1, ["300"]), 0.3, "bajo", None),
        ((1, 0, 1, ["500"]), 0.4, "medio", None),
        ((1, 1, 0, ["1000"]), 0.7, "alto", "high_reversal_rate"),
        ((10, 3, 0), 0.15, "bajo", "high_reversal_rate"),
        ((5, 0, 1, ["1000"]), 0.26, "bajo", "high_amount_and_rejected_rate"),
        ((6, 0, 1, ["1500"]), 0.25, "bajo", None),
        # 1/32 is 0.03125, which rounds up to 0.0313; half of that rounds up again.
        ((32, 1, 0), 0.0157, "bajo", None),
    ],
)
def test_daily_merchant_risk_score_level_and_anomaly_reason(
    spark, day, score, level, reason
):
    kpis_df = gold.risk_kpis(
        _make_daily_activity(spark, *day),
        create_silver_df(spark, MERCHANTS, [merchant(1)]),
    )
    flagged_df = gold.with_anomaly_flag(kpis_df)
    actual = flagged_df.select(
        "risk_score", "calculated_risk_level", "anomaly_reason"
    ).collect()
    assert actual == [(score, level, reason)]


def test_risk_score_uses_rounded_measures_in_gold_and_unrounded_in_fact(spark):
    transactions_df = _make_daily_activity(
        spark, 32, reversed_count=1, amounts=("999.99", "1000")
    )
    (kpi,) = gold.risk_kpis(
        transactions_df, create_silver_df(spark, MERCHANTS, [])
    ).collect()
    (fact,) = star.fact_transactions(transactions_df).collect()
    assert kpi.avg_amount == fact.avg_amount == 1000
    assert (kpi.risk_score, fact.risk_score) == (0.2157, 0.1156)
    assert kpi.merchant_name is None


def test_user_risk_level_threshold_is_inclusive(spark):
    empty_users_df = create_silver_df(spark, USERS, [])
    (summary,) = gold.user_channel_summary(
        _make_daily_activity(spark, 2, 1, 2), empty_users_df
    ).collect()
    assert (summary.user_risk_score, summary.calculated_user_risk_level) == (
        0.7,
        "alto",
    )


def test_max_amounts_aggregate_without_precision_loss(spark):
    max_amount = Decimal("9999999999999999.99")
    (fact,) = star.fact_transactions(
        _make_daily_activity(spark, 20, amounts=[str(max_amount)])
    ).collect()
    assert (fact.total_amount, fact.avg_amount) == (max_amount * 20, max_amount)


def test_sum_of_partial_reversals_can_exceed_payment(spark):
    records = [
        *map(transaction, (1, 2, 3, 4)),
        *[make_reversal(i, of=1, amount="6") for i in (11, 12)],
        *[make_reversal(i, of=2, amount="5") for i in (13, 14)],
        make_reversal(15, of=2, status="rechazado"),
        make_reversal(16, of=2, currency="USD"),
    ]
    transactions_df = create_silver_df(spark, TRANSACTIONS, records)
    (over_reversed,) = reversals.find_over_reversed_payments(transactions_df).collect()
    assert (over_reversed.reversal_count, over_reversed.excess_amount) == (2, 2)
    (duplicate_charges,) = reversals.find_duplicate_charges(transactions_df).collect()
    assert (duplicate_charges.charge_count, duplicate_charges.unrefunded_amount) == (
        4,
        8,
    )
