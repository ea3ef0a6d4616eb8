"""Test rejection reasons, their precedence, and that silver and quarantine never overlap."""

from __future__ import annotations

import json

import pytest

from tests.support.records import (
    create_bronze_df,
    make_raw_rows,
    merchant,
    make_reversal,
    transaction,
    user,
)
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS, get_feed
from tillwatch.plans.audits import find_shadowed_records
from tillwatch.plans.quarantine import build_quarantine
from tillwatch.plans.silver import build_silver

# Rejection reasons in precedence order, each with a field and a synthetic value that triggers it.
INVALID_FIELD_CASES = {
    TRANSACTIONS: {
        "transaction_id_null": ("transaction_id", " "),
        "invalid_transaction_id": ("transaction_id", "TXN-20250101-00001\n"),
        "user_id_null": ("user_id", None),
        "invalid_user_id": ("user_id", "usr-000001"),
        "merchant_id_null": ("merchant_id", ""),
        "invalid_merchant_id": ("merchant_id", "MCH-０0001"),
        "channel_null": ("channel", None),
        "invalid_channel": ("channel", "kiosk"),
        "transaction_type_null": ("transaction_type", None),
        "invalid_transaction_type": ("transaction_type", "pago\t"),
        "amount_null_or_invalid": ("amount", "n/a"),
        "amount_not_positive": ("amount", "0.004"),
        "currency_null": ("currency", None),
        "invalid_currency": ("currency", "EUR"),
        "invalid_transaction_date": ("transaction_date", "2025-02-30"),
        "status_null": ("status", None),
        "invalid_status": ("status", "approved"),
        "reversal_without_reference_id": ("reference_id", " "),
    },
    MERCHANTS: {
        "merchant_id_null": ("merchant_id", None),
        "invalid_merchant_id": ("merchant_id", "MCH-000001"),
        "merchant_name_null": ("merchant_name", " "),
        "category_null": ("category", None),
        "invalid_category": ("category", "educación"),
        "country_null": ("country", None),
        "invalid_country": ("country", "BR"),
        "invalid_affiliation_date": ("affiliation_date", None),
        "status_null": ("status", ""),
        "invalid_status": ("status", "cerrado"),
        "invalid_risk_level": ("risk_level", "critico"),
    },
    USERS: {
        "user_id_null": ("user_id", None),
        "invalid_user_id": ("user_id", "USR-1"),
        "full_name_null": ("full_name", ""),
        "document_id_null": ("document_id", None),
        "email_null": ("email", None),
        "invalid_email": ("email", "someone@example"),
        "phone_null": ("phone", None),
        "invalid_phone": ("phone", "+9991234"),
        "country_null": ("country", " "),
        "invalid_country": ("country", "PER"),
        "invalid_segment": ("segment", "vip"),
        "invalid_registration_date": ("registration_date", "1/1/2020"),
    },
}
VALID_RECORD_FACTORIES = {
    TRANSACTIONS: lambda i: make_reversal(i, of=0),
    MERCHANTS: merchant,
    USERS: user,
}

parametrize_feeds = pytest.mark.parametrize(
    "feed", INVALID_FIELD_CASES, ids=lambda feed: feed.name
)


def _get_rejection_reasons(spark, feed, records):
    quarantine_df = build_quarantine(
        create_bronze_df(spark, feed, make_raw_rows(records)), feed
    )
    return [
        row.rejection_reason for row in quarantine_df.orderBy("record_no").collect()
    ]


@parametrize_feeds
def test_record_with_one_invalid_field_is_quarantined_and_excluded_from_silver(
    spark, feed
):
    invalid_records = [
        VALID_RECORD_FACTORIES[feed](i) | dict([invalid_field])
        for i, invalid_field in enumerate(INVALID_FIELD_CASES[feed].values())
    ]
    records = [*invalid_records, VALID_RECORD_FACTORIES[feed](99)]
    assert _get_rejection_reasons(spark, feed, records) == list(
        INVALID_FIELD_CASES[feed]
    )
    (silver_row,) = build_silver(
        create_bronze_df(spark, feed, make_raw_rows(records)), feed
    ).collect()
    assert silver_row.record_no == len(records)


@parametrize_feeds
def test_first_failed_rule_determines_rejection_reason(spark, feed):
    invalid_fields = list(INVALID_FIELD_CASES[feed].values())
    records = [
        VALID_RECORD_FACTORIES[feed](i) | dict(reversed(invalid_fields[i:]))
        for i in range(len(invalid_fields))
    ]
    assert _get_rejection_reasons(spark, feed, records) == list(
        INVALID_FIELD_CASES[feed]
    )


def test_optional_fields_may_be_missing(spark):
    assert not _get_rejection_reasons(spark, MERCHANTS, [merchant(1, risk_level=" ")])
    assert not _get_rejection_reasons(spark, USERS, [user(1, segment=None)])
    assert not _get_rejection_reasons(
        spark, TRANSACTIONS, [transaction(1, reference_id="")]
    )


def test_arrival_order_is_time_then_file_then_position(spark):
    rows = [
        *make_raw_rows([transaction(1, amount="4")], "2025-01-03", "a"),
        *make_raw_rows([transaction(1, amount="3")], "2025-01-02", "c"),
        *make_raw_rows(
            [transaction(1, amount="1"), transaction(1, amount="2")], "2025-01-02", "b"
        ),
    ]
    (silver_row,) = build_silver(
        create_bronze_df(spark, TRANSACTIONS, rows), TRANSACTIONS
    ).collect()
    assert silver_row.amount == 1


def test_invalid_first_arrival_shadows_later_correction(spark):
    bronze_df = create_bronze_df(
        spark, TRANSACTIONS, make_raw_rows([transaction(1, amount="?"), transaction(1)])
    )
    assert build_silver(bronze_df, TRANSACTIONS).isEmpty()
    (rejected_row,) = build_quarantine(bronze_df, TRANSACTIONS).collect()
    assert "amount" not in json.loads(rejected_row.raw_record)
    (shadowed_row,) = find_shadowed_records(bronze_df, TRANSACTIONS).collect()
    assert (shadowed_row.record_no, shadowed_row.blocking_reason) == (
        2,
        "amount_null_or_invalid",
    )


def test_get_feed_normalizes_name_and_rejects_unknown_feeds():
    assert get_feed("\tUsers ") is USERS
    with pytest.raises(ValueError, match="disputes"):
        get_feed("disputes")
