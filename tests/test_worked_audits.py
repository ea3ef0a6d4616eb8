"""Test the audit queries against hand-computed results. All records and defects are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support.records import make_raw_rows, merchant, transaction, user
from tests.support.worked import make_transactions
from tillwatch.feeds import TRANSACTIONS, USERS
from tillwatch.queries import audits, ingestion


def test_expectations_are_evaluated_independently_after_deduplication(case):
    records = [
        transaction(1),
        transaction(1, channel="fax"),
        transaction(2, amount="0", currency="EUR"),
        transaction(3, transaction_type="reversa", amount=None),
        transaction(4, transaction_id=None),
        transaction(5, transaction_id=" ", status="?"),
    ]
    lines = case(transactions=records, users=[user(1, segment=None)]).lines(
        audits.expectation_metrics
    )
    assert [line for line in lines if not line.endswith(" 0")] == [
        "transactions valid_amount 2 2",
        "transactions valid_currency 3 1",
        "transactions valid_reversal_reference 3 1",
        "transactions valid_transaction_id 3 1",
    ]
    assert {"users valid_segment 1 0", "merchants valid_merchant_status 0 0"} < set(
        lines
    )
    assert len(lines) == 25


def test_reconciliation_assigns_each_record_to_one_category(case):
    first_batch = make_raw_rows(
        [transaction(1), transaction(2, amount="?"), transaction(1)], "2025-01-02"
    )
    second_batch = make_raw_rows(
        [transaction(1, amount="?"), transaction(2), transaction(2)], "2025-01-03"
    )
    assert case(transactions=second_batch + first_batch).lines(
        audits.layer_reconciliation
    ) == [
        "transactions 2025-01-02 3 1 1 1 0",
        "transactions 2025-01-03 3 0 1 0 2",
    ]


def test_redelivery_audit_treats_earliest_arrival_as_original(case):
    records = [
        *make_raw_rows([user(1), user(1), user(2)], "2025-01-01", "z"),
        *make_raw_rows([user(1), user(1)], "2025-01-02", "a"),
        *make_raw_rows([user(2), user(2, country="pe")], "2025-01-03", "b"),
    ]
    assert case(users=records).lines(audits.redelivered_records_by_file) == [
        "users a 2 0 0 2 True",
        "users b 2 1 0 1 False",
        "users z 3 2 1 0 False",
    ]


def test_file_is_flagged_when_rejection_z_score_is_at_least_four(case):
    # 98 valid records give a 1% baseline. One rejection has a z-score of 3.9 in 6 records, 4.3 in 5.
    records = make_raw_rows(make_transactions(0, 98), name="big")
    records += make_raw_rows(
        [*make_transactions(100, 5), transaction(200, amount="0")], name="six"
    )
    users = make_raw_rows(map(user, range(98)), name="big")
    users += make_raw_rows([*map(user, range(4)), user(9, phone=None)], name="five")
    assert case(transactions=records, users=users).lines(
        audits.delivery_quality_by_file
    ) == [
        "transactions big 98 0 - 0.0 0.1667 False",
        "transactions six 6 1 amount_not_positive 0.1667 0.0 False",
        "users big 98 0 - 0.0 0.2 False",
        "users five 5 1 phone_null 0.2 0.0 True",
    ]


def test_rejected_values_are_reported_in_raw_form(case):
    records = [
        transaction(1, channel=" Fax ", amount="0"),
        transaction(2, amount="$ -5"),
        transaction(3, transaction_type="reversa", reference_id=" "),
        transaction(4),
    ]
    dataset = case(transactions=records, users=[user(1, email=None)])
    assert dataset.lines(
        audits.rejected_original_values, "record_no original_value field_name"
    ) == [
        "1  Fax  channel",
        "1 - email",
        "2 $ -5 amount",
        "3   reference_id",
    ]


def test_amount_parse_audit_reports_first_matching_issue(case):
    amounts = [
        "1.234,50",
        "(7,5)",
        "1e3",
        "S/. 80",
        "(12.00)",
        "1,234",
        "1,23.45",
        "5 EUR",
        "2.50",
    ]
    records = [transaction(i, amount=amount) for i, amount in enumerate(amounts)]
    assert case(transactions=records).lines(
        audits.amount_parse_audit, "raw_amount amount suspicion"
    ) == [
        "(12.00) 12.00 parentheses",
        "(7,5) 75.00 decimal_comma",
        "1.234,50 1.23 decimal_comma",
        "1e3 13.00 exponent",
        "S/. 80 0.80 leading_dot",
    ]


def test_transaction_is_late_when_delayed_at_least_two_days(case):
    days = [
        "2025-01-11",
        "2025-01-10",
        "2025-01-09",
        "2025-01-08",
        "2025-01-08",
        "2024-12-31",
    ]
    records = [transaction(i, transaction_date=day) for i, day in enumerate(days)]
    rows = make_raw_rows(records, "2025-01-10 23:59") + make_raw_rows(
        [transaction(9)], "2024-12-30"
    )
    assert case(transactions=rows).lines(audits.late_arrival_profile) == [
        "2024-12-30 1 1 0 0 0 -2",
        "2025-01-10 6 1 2 3 2 10",
    ]


def test_referential_integrity_counts_missing_rejected_and_not_yet_registered_parties(
    case,
):
    parties = [(1, 1), (2, 2), (3, 2), (3, 3), (4, 4), (4, 2), (4, 2)]
    records = [
        transaction(
            i, merchant_id=f"MCH-{merchant_no:05d}", user_id=f"USR-{user_no:06d}"
        )
        for i, (merchant_no, user_no) in enumerate(parties)
    ]
    merchants = [merchant(i, affiliation_date=f"2025-01-0{i}") for i in (1, 2, 2)]
    users = [user(i, registration_date=f"2025-01-0{i}") for i in (1, 2)]
    merchants += [merchant(3, status="?"), merchant(3)]
    dataset = case(
        transactions=records, merchants=merchants, users=[*users, user(3, phone="?")]
    )
    assert dataset.lines(audits.referential_integrity_report) == [
        "2025-01-01 7 3 2 1 1 1 4"
    ]


def test_header_audit_detects_reordered_columns_missing_columns_and_missing_header(
    case,
):
    header = ",".join(TRANSACTIONS.columns)
    file_contents = {
        "transactions/fine.csv": f"\n{header.upper()},extra\nrecord",
        "transactions/swapped.csv": header.replace(
            "amount,currency", "currency,amount"
        ),
        "transactions/short.csv": header.removesuffix(",reference_id"),
        "transactions/empty.csv": "",
        "users/bare.txt": "USR-000001|Person 1",
    }
    files = [
        {"source_file": name, "file_text": text, "landed_at": datetime(2025, 1, 1)}
        for name, text in file_contents.items()
    ]
    assert case(landing_files=files).lines(ingestion.landing_header_audit) == [
        "transactions/short.csv missing_columns reference_id",
        "transactions/swapped.csv reordered_columns amount,currency",
        f"users/bare.txt no_header {','.join(USERS.columns)}",
    ]
