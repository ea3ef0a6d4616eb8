"""Test the gold and star schema tables against hand-computed results. All data is synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

from tests.support.records import merchant, make_reversal, transaction, user
from tests.support.worked import make_transactions
from tillwatch.queries import gold, silver, star


def test_daily_rates_group_unknown_merchants_separately(case):
    records = [
        transaction(1, amount="10.00"),
        make_reversal(2, of=1, amount="0.01", status="rechazado"),
        transaction(3, amount="0.01", status="rechazado", merchant_id="MCH-00002"),
        transaction(4, amount="0.01", merchant_id="MCH-00009"),
        transaction(5, amount="0.02", merchant_id="MCH-00008"),
    ]
    dataset = case(transactions=records, merchants=[merchant(1), merchant(2)])
    assert dataset.lines(gold.gold_daily_reversal_rate) == [
        "2025-01-01 - - web PEN 2 0 0 0.03 0.02 0.0 0.0",
        "2025-01-01 PE retail web PEN 3 1 2 10.02 3.34 0.3333 0.6667",
    ]


def test_dim_merchant_contains_only_valid_earliest_records(case):
    merchants = [
        merchant(2, status=" Suspendido", risk_level=None),
        merchant(2),
        merchant(3, country="BR"),
    ]
    assert case(transactions=[transaction(1)], merchants=merchants).lines(
        star.dim_merchant
    ) == ["MCH-00002 Shop 2 retail PE 2020-01-01 suspendido -"]


def test_preferred_channel_breaks_ties_alphabetically(case):
    user_channels = [
        (1, "web"),
        (1, "pos"),
        (2, "web"),
        (2, "web"),
        (2, "app"),
        (9, "app"),
    ]
    records = [
        transaction(
            i, user_id=f"USR-{user_no:06d}", channel=channel, status="rechazado"
        )
        for i, (user_no, channel) in enumerate(user_channels)
    ]
    dataset = case(transactions=records, users=map(user, (1, 2, 3)))
    assert dataset.lines(star.dim_user, "user_id email preferred_channel") == [
        "USR-000001 person1@mail.example pos",
        "USR-000002 person2@mail.example web",
        "USR-000003 person3@mail.example sin_canal",
    ]


def test_dim_date_uses_iso_weeks_and_sunday_as_day_one(case):
    days = ["2024-12-30", "30/12/2024", "20210103", "2025-07-05"]
    records = [transaction(i, transaction_date=day) for i, day in enumerate(days)]
    assert case(transactions=records).lines(star.dim_date) == [
        "2021-01-03 2021 1 1 January 53 3 1 Sunday",
        "2024-12-30 2024 4 12 December 1 30 2 Monday",
        "2025-07-05 2025 3 7 July 27 5 7 Saturday",
    ]


def test_risk_level_uses_unrounded_mean_score(case):
    # The web channel's fact rows score 0.5, 0.3333 and 0.3666. Their mean, 0.39997, rounds to 0.4.
    records = [
        *make_transactions(0, 1, reversals=1, amount="40"),
        *make_transactions(10, 3, reversals=2, user_id="USR-000002"),
        *make_transactions(1000, 1661, reversals=1218, user_id="USR-000003"),
        make_reversal(20, of=0, channel="app"),
        transaction(21, channel="app", status="rechazado", currency="USD"),
    ]
    columns = "channel transaction_count avg_amount reversal_rate avg_risk_score calculated_risk_level"
    assert case(transactions=records).lines(
        star.mv_risk_by_merchant_channel, columns
    ) == [
        "app 2 10.00 0.5 0.4 medio",
        "web 1665 20.00 0.7333 0.4 bajo",
    ]


def test_monthly_report_counts_distinct_users_and_merchants(case):
    records = [
        transaction(1),
        make_reversal(2, of=1, transaction_date="2025-01-31"),
        transaction(3, user_id="USR-000009", merchant_id="MCH-00002"),
        transaction(
            4,
            user_id="USR-000002",
            merchant_id="MCH-00009",
            transaction_date="2025-02-01",
        ),
    ]
    users = [user(1, segment=None), user(2)]
    merchants = [merchant(1), merchant(2)]
    assert case(transactions=records, users=users, merchants=merchants).lines(
        star.star_monthly_report
    ) == [
        "2025 1 PE - Canal Web PEN 3 1 30.00 2 2 0.3333",
        "2025 2 - estandar Canal Web PEN 1 0 10.00 1 1 0.0",
    ]


def test_transaction_with_rejected_merchant_is_quarantined_with_full_record(case):
    records = [transaction(1), transaction(2, merchant_id="MCH-00002", amount="7.5")]
    dataset = case(
        transactions=records, merchants=[merchant(1), merchant(2, category="?")]
    )
    hash_input = "TXN-20250101-00002||USR-000001||MCH-00002||web||pago||7.5||PEN||2025-01-01||aprobado"
    assert dataset.lines(silver.quarantine_unknown_merchants) == [
        'TXN-20250101-00002 transactions unknown_merchant {"transaction_id":"TXN-20250101-00002",'
        '"user_id":"USR-000001","merchant_id":"MCH-00002","channel":"web",'
        '"transaction_type":"pago",'
        '"amount":7.50,"currency":"PEN","transaction_date":"2025-01-01","status":"aprobado",'
        '"_source_name":"transactions","_source_file":"2025-01-02",'
        f'"_record_hash":"{hashlib.sha256(hash_input.encode()).hexdigest()}"}}'
    ]


def test_usd_risk_kpis_use_latest_valid_exchange_rate_as_of_transaction_date(case):
    quotes = [
        (2, " pen", "9", 1),
        (2, "PEN", "3", 2),
        (2, "PEN", "4", 2),
        (3, "PEN", "0", 3),
    ]
    quotes += [(9, "PEN", "8", 9), (1, "USD", "2", 1), (1, "COP", "0.000001", 1)]
    rates = [
        {
            "rate_date": date(2025, 1, day),
            "currency": currency,
            "units_per_usd": Decimal(rate),
            "published_at": datetime(2025, 2, published_day),
        }
        for day, currency, rate, published_day in quotes
    ]
    rejected_payments = [
        ("2025-01-01", "PEN", "4000"),
        ("2025-01-02", "PEN", "3999.98"),
        ("2025-01-08", "PEN", "3999.97"),
        ("2025-01-08", "USD", "499.99"),
        ("2025-01-09", "COP", "9999999999999999.99"),
    ]
    records = [
        transaction(
            i,
            transaction_date=day,
            currency=currency,
            amount=amount,
            status="rechazado",
        )
        for i, (day, currency, amount) in enumerate(rejected_payments)
    ]
    columns = "transaction_date units_per_usd avg_amount_usd risk_score local_risk_level anomaly_reason"
    assert case(transactions=records, exchange_rates=rates).lines(
        gold.gold_risk_kpis_in_usd, columns
    ) == [
        "2025-01-01 - - 0.3 medio normal",
        "2025-01-02 4.000000 1000.00 0.5 medio high_amount_and_rejected_rate",
        "2025-01-08 1.000000 499.99 0.3 bajo normal",
        "2025-01-08 4.000000 999.99 0.4 medio normal",
        "2025-01-09 0.000001 9999999999999999990000.00 0.5 medio high_amount_and_rejected_rate",
    ]
