"""Test the investigation reports against hand-computed results. All data is synthetic."""

from __future__ import annotations

from tests.support.records import (
    make_raw_rows,
    merchant,
    make_reversal,
    transaction,
    user,
)
from tests.support.worked import make_transactions
from tillwatch.queries import investigations as reports


def _fields_for_day(day: int, **fields: str) -> dict:
    return {"transaction_date": f"2025-01-{day:02d}", **fields}


def test_ranks_top_ten_merchants_with_at_least_twenty_transactions(case):
    # Merchant n has n reversals in 20 transactions. 11, 12 and 13 tie on score, but 13 has more volume.
    merchant_specs = [(merchant_no, 20, merchant_no) for merchant_no in range(12)] + [
        (12, 20, 11),
        (13, 40, 22),
        (14, 19, 19),
    ]
    records = [
        record
        for merchant_no, count, reversals in merchant_specs
        for record in make_transactions(
            100 * merchant_no, count, reversals, merchant_id=f"MCH-{merchant_no:05d}"
        )
    ]
    dataset = case(transactions=records, merchants=[merchant(0)])
    assert dataset.lines(
        reports.top_risky_merchants, "merchant_id country risk_rank avg_risk_score"
    ) == [
        "MCH-00000 PE 1 0.0",
        "MCH-00004 - 10 0.1",
        "MCH-00005 - 9 0.125",
        "MCH-00006 - 8 0.15",
        "MCH-00007 - 7 0.175",
        "MCH-00008 - 6 0.2",
        "MCH-00009 - 5 0.225",
        "MCH-00010 - 4 0.25",
        "MCH-00011 - 2 0.275",
        "MCH-00012 - 3 0.275",
        "MCH-00013 - 1 0.275",
    ]


def test_anomaly_case_includes_all_its_transactions_with_user_risk(case):
    records = [
        *make_transactions(1, 2, reversals=1),
        transaction(3, user_id="USR-000002", status="rechazado"),
        *make_transactions(4, 4, reversals=1, currency="USD"),
    ]
    columns = "transaction_id anomaly_reason risk_score segment user_risk_score"
    columns += " calculated_user_risk_level"
    assert case(transactions=records, users=[user(1)]).lines(
        reports.anomaly_case_transactions, columns
    ) == [
        "TXN-20250101-00001 high_reversal_rate 0.2666 estandar 0.2 bajo",
        "TXN-20250101-00002 high_reversal_rate 0.2666 estandar 0.2 bajo",
        "TXN-20250101-00003 high_reversal_rate 0.2666 - 0.4 medio",
    ]


def test_anomaly_streak_ends_on_normal_or_missing_day(case):
    records = [
        make_reversal(day, of=0, **_fields_for_day(day)) for day in (1, 2, 4, 5, 6, 8)
    ]
    records += [
        transaction(3, **_fields_for_day(3)),
        *make_transactions(20, 2, 2, **_fields_for_day(2, channel="pos", amount="500")),
    ]
    assert case(transactions=records).lines(reports.anomaly_streaks) == [
        "MCH-00001 2025-01-01 2025-01-02 2 3 4 0.6",
        "MCH-00001 2025-01-04 2025-01-06 3 3 3 0.5",
    ]


def test_rolling_reversal_rate_uses_seven_calendar_day_window(case):
    records = [
        *make_transactions(0, 2, 1, **_fields_for_day(1)),
        *make_transactions(10, 8, 2, **_fields_for_day(7)),
        transaction(20, **_fields_for_day(8)),
    ]
    assert case(transactions=records).lines(reports.merchant_rolling_reversal_rate) == [
        "MCH-00001 2025-01-01 2 2 1 0.5 True",
        "MCH-00001 2025-01-07 8 10 3 0.3 True",
        "MCH-00001 2025-01-08 1 9 2 0.2222 False",
    ]


def test_running_net_amount_is_partitioned_by_currency(case):
    records = [
        transaction(1),
        transaction(2, status="pendiente"),
        transaction(3, transaction_type="retiro", amount="4"),
        make_reversal(4, of=1, **_fields_for_day(3, amount="12.50")),
        transaction(5, **_fields_for_day(2, currency="USD")),
    ]
    assert case(transactions=records).lines(reports.merchant_net_amounts) == [
        "MCH-00001 PEN 2025-01-01 10.00 0.00 4.00 10.00 10.00",
        "MCH-00001 PEN 2025-01-03 0.00 12.50 0.00 -12.50 -2.50",
        "MCH-00001 USD 2025-01-02 10.00 0.00 0.00 10.00 10.00",
    ]


def test_velocity_alert_requires_five_transactions_and_five_times_thirty_day_average(
    case,
):
    histories = [
        (1, 30, "2025-01-01", 5),
        (2, 31, "2025-01-01", 5),
        (3, 31, "2024-12-31", 5),
    ]
    records = [
        transaction(
            0,
            **_fields_for_day(
                31, user_id="USR-000003", merchant_id="MCH-00002", status="rechazado"
            ),
        )
    ]
    for user_no, prior_count, prior_date, burst_count in [*histories, (4, 0, "", 4)]:
        records += make_transactions(
            100 * user_no,
            prior_count,
            user_id=f"USR-{user_no:06d}",
            transaction_date=prior_date,
        )
        records += make_transactions(
            100 * user_no + 50,
            burst_count,
            **_fields_for_day(31, user_id=f"USR-{user_no:06d}"),
        )
    alerts = case(transactions=records).lines(reports.user_velocity_alerts)
    assert [line for line in alerts if "2025-01-31" in line] == [
        "USR-000001 2025-01-31 5 30 0 1",
        "USR-000003 2025-01-31 6 0 1 2",
    ]


def test_reversal_matching_outcomes_follow_precedence_order(case):
    mismatched_fields = {
        "user_id": "USR-000002",
        "currency": "USD",
        **_fields_for_day(1),
        "amount": "10.01",
    }

    def make_mismatched_reversal(transaction_no: int, of: int, count: int) -> dict:
        return make_reversal(transaction_no, of, **_fields_for_day(5)) | dict(
            list(mismatched_fields.items())[len(mismatched_fields) - count :]
        )

    records = [
        transaction(1, **_fields_for_day(2)),
        transaction(2, **_fields_for_day(2, status="pendiente")),
        make_mismatched_reversal(11, of=99, count=4),
        make_mismatched_reversal(12, of=19, count=4),
        make_mismatched_reversal(13, of=2, count=4),
        make_mismatched_reversal(14, of=2, count=3),
        make_mismatched_reversal(15, of=2, count=2),
        make_mismatched_reversal(16, of=1, count=2),
        make_mismatched_reversal(17, of=1, count=1),
        make_reversal(18, of=1, **_fields_for_day(5, amount="9.99")),
        make_reversal(19, of=1, **_fields_for_day(2, status="rechazado")),
    ]
    columns = "transaction_id original_amount days_after reversals_of_reference outcome"
    lines = case(transactions=records).lines(reports.reversal_matching, columns)
    assert [line.removeprefix("TXN-20250101-000") for line in lines] == [
        "11 - - 1 not_found",
        "12 10.00 -1 1 reverses_reversal",
        "13 10.00 -1 3 party_mismatch",
        "14 10.00 -1 3 currency_mismatch",
        "15 10.00 -1 3 original_not_approved",
        "16 10.00 -1 4 before_original",
        "17 10.00 3 4 excess",
        "18 10.00 3 4 partial",
        "19 10.00 0 4 full",
    ]


def test_cohorts_ignore_reversals_before_payment_and_report_maturity(case):
    reversal_specs = [(1, 5), (2, 5), (2, 8), (3, 7), (4, 13), (5, 14)]
    records = make_transactions(1, 5, **_fields_for_day(6)) + [
        transaction(6, **_fields_for_day(13)),
        transaction(7, **_fields_for_day(20)),
    ]
    records += [
        make_reversal(i, original_no, **_fields_for_day(day))
        for i, (original_no, day) in enumerate(reversal_specs, 10)
    ]
    assert case(transactions=make_raw_rows(records, "2025-01-26")).lines(
        reports.reversal_cohorts
    ) == [
        "2025-01-06 web 5 0.2 0.6 0.8 0.8 7",
        "2025-01-13 web 1 0.0 0.0 0.0 0.0 1",
        "2025-01-20 web 1 0.0 0.0 0.0 0.0 -",
    ]


def test_first_valid_final_status_settles_pending_transaction(case):
    pending = [transaction(i, status="pendiente") for i in (1, 2)]
    rows = [
        *make_raw_rows(
            [*pending, transaction(3), transaction(4, status="pendiente", amount="0")]
        ),
        *make_raw_rows(
            [transaction(1, amount="?"), *pending, transaction(4)], "2025-01-02 01:00"
        ),
        *make_raw_rows(
            [transaction(1, status="rechazado"), transaction(1)], "2025-01-02 02:00"
        ),
    ]
    columns = "transaction_id outcome settled_at seconds_pending"
    assert case(transactions=rows).lines(reports.pending_settlements, columns) == [
        "TXN-20250101-00001 rechazado 2025-01-02 02:00:00 7200",
        "TXN-20250101-00002 pendiente - -",
    ]


PROFILES = [
    *make_raw_rows([merchant(1), merchant(1, risk_level=None)], "2025-01-01 08:00"),
    *make_raw_rows(
        [merchant(1, risk_level=None), merchant(1, country="?")], "2025-01-02 08:00"
    ),
    *make_raw_rows([merchant(1, risk_level=None)], "2025-01-03 08:00"),
    *make_raw_rows(
        [merchant(1, risk_level=None, status="suspendido")], "2025-01-03 09:00"
    ),
    *make_raw_rows([merchant(1)], "2025-01-03 10:00"),
    *make_raw_rows([merchant(1, risk_level="alto")], "2025-01-05 08:00"),
]


def test_profile_history_retains_short_lived_versions(case):
    columns = "version_no status risk_level valid_from valid_to changed_fields"
    assert case(merchants=PROFILES[::-1]).lines(
        reports.merchant_profile_history, columns
    ) == [
        "1 activo bajo 2025-01-01 08:00:00 2025-01-01 08:00:00 -",
        "2 activo - 2025-01-01 08:00:00 2025-01-03 09:00:00 risk_level",
        "3 suspendido - 2025-01-03 09:00:00 2025-01-03 10:00:00 status",
        "4 activo bajo 2025-01-03 10:00:00 2025-01-05 08:00:00 status,risk_level",
        "5 activo alto 2025-01-05 08:00:00 - risk_level",
    ]


def test_watchlist_exposure_includes_suspension_lifted_same_day(case):
    other_merchants = [
        merchant(2, status="inactivo"),
        merchant(3, country="?"),
        merchant(3, status="inactivo"),
    ]
    records = [transaction(day, **_fields_for_day(day)) for day in (2, 3, 4, 9)]
    records += [
        transaction(10 + i, **_fields_for_day(3, merchant_id=f"MCH-0000{i}"))
        for i in (1, 2, 3)
    ]
    records.append(transaction(20, **_fields_for_day(3, status="rechazado")))
    dataset = case(
        transactions=records, merchants=PROFILES + make_raw_rows(other_merchants)
    )
    assert dataset.lines(reports.missed_watchlist_exposure) == [
        "MCH-00001 2025-01-03 PEN 2 20.00 merchant_suspended 2025-01-03 09:00:00 True",
        "MCH-00001 2025-01-09 PEN 1 10.00 merchant_high_risk 2025-01-05 08:00:00 True",
        "MCH-00003 2025-01-03 PEN 1 10.00 merchant_inactive 2025-01-02 00:00:00 False",
    ]


def test_takeover_alert_requires_previously_unseen_contact(case):
    profiles = [
        *make_raw_rows([user(1), user(2), user(2, phone="+99912345678")], "2025-01-01"),
        *make_raw_rows(
            [user(1, email="other@mail.example"), user(1)], "2025-01-05 12:00"
        ),
        *make_raw_rows(
            [user(1, email="OTHER@mail.example"), user(1, phone="spoiled")],
            "2025-01-20",
        ),
    ]
    withdrawals = [(1, 1), (1, 5), (1, 12), (1, 13), (1, 20), (2, 2)]
    records = [
        transaction(
            i,
            **_fields_for_day(
                day, user_id=f"USR-{user_no:06d}", transaction_type="retiro"
            ),
        )
        for i, (user_no, day) in enumerate(withdrawals)
    ]
    dataset = case(
        transactions=[*records, transaction(9, **_fields_for_day(5))], users=profiles
    )
    assert dataset.lines(reports.contact_change_withdrawals) == [
        "USR-000001 2025-01-05 PEN 1 10.00 email 0",
        "USR-000001 2025-01-12 PEN 1 10.00 email 7",
        "USR-000002 2025-01-02 PEN 1 10.00 phone 1",
    ]


def test_backtest_uses_seven_day_lookahead(case):
    # Day 1: 1 reversal in 2, positive label (3 in 10 next week). Day 8: 3 in 10, negative label.
    # Day 9 has no reversals and no transactions in the following week.
    records = [
        *make_transactions(0, 2, 1, **_fields_for_day(1)),
        *make_transactions(10, 10, 3, **_fields_for_day(8)),
        transaction(30, **_fields_for_day(9)),
    ]
    lines = case(transactions=records).lines(reports.anomaly_threshold_backtest)
    assert len(lines) == 50
    assert {
        "30 2 1 1 0 0 0.5 1.0",
        "30 10 0 1 1 0 0.0 0.0",
        "40 1 1 0 0 1 1.0 1.0",
        "50 2 1 0 0 1 1.0 1.0",
        "60 1 0 0 1 1 - 0.0",
        "10 20 0 0 1 1 - 0.0",
    } < set(lines)


def test_backtest_returns_all_threshold_combinations_for_empty_input(case):
    assert (
        case().lines(reports.anomaly_threshold_backtest, "true_negatives alert_recall")
        == ["0 -"] * 50
    )
