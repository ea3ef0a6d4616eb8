"""Generate a small dataset in which most rows are edge cases.

All data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.records import (
    append_rows,
    make_raw_rows,
    merchant,
    make_reversal,
    transaction,
    transaction_id,
    user,
)
from tillwatch import vocabulary as words
from tillwatch.feeds import TRANSACTIONS, USERS

_AMOUNTS = (
    *(
        "10",
        "499.99",
        "499.995",
        "500",
        "999.99",
        "1000.01",
        "0.005",
        "5.",
        ".5",
        "$2,300.405",
    ),
    *("7.654,20", "12,5 €", "3e2", "S/. 80", "(41.60)", "+19", "9999999999999999.99"),
)
_INVALID_AMOUNTS = (
    "0",
    "0.004",
    "-3",
    "4-",
    "1.2.3",
    ".",
    "n/a",
    "１２",
    "9999999999999999.995",
)
_INVALID_DATES = (
    "2025-02-29",
    "31/04/2025",
    "2025-1-5",
    "0000-01-01",
    "202501011",
    "2025/01/05",
)
_OUTLIER_DATES = ("1970-01-01", "31/12/2099", "20241230", "1500-03-01")

# Boundary values for the cutoffs, the deduplication and pairing windows, and a DST transition.
_LANDING_TIMESTAMPS = (
    "2024-12-02 00:00:00",
    "2024-12-25 00:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-01-01 00:00:00",
    "2025-01-08 00:00:00.000001",
    "2025-01-31 00:00:00",
    "2025-02-28 23:59:59",
    "2025-03-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-03-16 02:30:00",
    "2025-03-31 00:00:00.500000",
)


def _perturb_record(record: dict, rng: random.Random) -> dict:
    """Randomly mutate some field values, which may or may not make them invalid."""
    mutations = (
        *[lambda text: f"  {text} "] * 3,
        str.upper,
        str.lower,
        lambda text: f"{text}\t",
        lambda text: f"\u00a0{text}",
        lambda text: f"{text}\n",
        lambda text: f'{text} "ñ\\/😀',
        lambda text: "",
        lambda text: " ",
        lambda text: None,
    )
    return {
        name: rng.choice(mutations)(text) if text and rng.random() < 0.04 else text
        for name, text in record.items()
    }


def _random_date(rng: random.Random) -> str:
    if rng.random() < 0.06:
        return rng.choice(_INVALID_DATES + _OUTLIER_DATES)
    day = date(2025, 1, 12) + timedelta(
        rng.choice([0, 1, 2, 4, 6, 7, 30, 31, 33, 34, 35])
    )
    return day.strftime(rng.choice(["%Y-%m-%d", "%d/%m/%Y", "%Y%m%d"]))


def _random_transaction(rng: random.Random) -> dict:
    transaction_type = rng.choice(
        ["pago", "pago", "pago", "reversa", "reversa", "retiro"]
    )
    has_reference = rng.random() < (0.95 if transaction_type == "reversa" else 0.1)
    return transaction(
        rng.randrange(900),
        user_id=f"USR-{rng.choice([1, 1, 1, 2, rng.randrange(70)]):06d}",
        merchant_id=f"MCH-{rng.choice([1, 1, 1, 2, rng.randrange(50)]):05d}",
        channel=rng.choice(["web", *words.CHANNELS]),
        transaction_type=transaction_type,
        amount=rng.choice(_INVALID_AMOUNTS if rng.random() < 0.06 else _AMOUNTS),
        currency=rng.choice(["PEN", "PEN", "PEN", "USD"]),
        transaction_date=_random_date(rng),
        status=rng.choice(["aprobado", "aprobado", *words.TRANSACTION_STATUSES]),
        reference_id=transaction_id(rng.randrange(900)) if has_reference else None,
    )


def _random_merchant(rng: random.Random) -> dict:
    return merchant(
        rng.randrange(45),
        merchant_name=rng.choice(['Café "Uno", S.A.', "Dos | Tres", "x" * 3000]),
        category=rng.choice(words.MERCHANT_CATEGORIES),
        country=rng.choice(words.COUNTRIES),
        affiliation_date=_random_date(rng),
        status=rng.choice(["activo", *words.MERCHANT_STATUSES]),
        risk_level=rng.choice([None, *words.RISK_LEVELS]),
    )


def _random_user(rng: random.Random) -> dict:
    return user(
        rng.randrange(60),
        full_name=rng.choice(["Núñez, A.", "Nun\u0303ez | B."]),
        document_id=rng.choice(
            [f"DOC{rng.randrange(90)}", f"+999{rng.randrange(90):09d}"]
        ),
        email=f"Person{rng.randrange(90)}@mail.example",
        phone=f"+999{rng.randrange(90):09d}",
        country=rng.choice(["BR", *words.COUNTRIES * 3]),
        segment=rng.choice([None, *words.USER_SEGMENTS]),
        registration_date=_random_date(rng),
    )


def _feed(
    make_record: Callable[[random.Random], dict],
    records_per_file: int,
    rng: random.Random,
) -> list[dict]:
    """Generate raw rows for files named in reverse landing order, including one duplicate file."""
    files = [
        [_perturb_record(make_record(rng), rng) for _ in range(records_per_file)]
        for _ in _LANDING_TIMESTAMPS
    ]
    files[0] += [files[0][0], dict.fromkeys(files[0][0])]
    files[-2] = files[1]
    rows = [
        row
        for i, (records, landed_at) in enumerate(zip(files, _LANDING_TIMESTAMPS))
        for row in make_raw_rows(records, landed_at, f"feed/{99 - i}")
    ]
    rng.shuffle(rows)
    return rows


def _make_disputes() -> list[dict]:
    """Build reversal cases: a long chain, a self-reference, a cycle with a tail, and direct matches."""
    chain = [
        transaction(1000),
        *[make_reversal(i + 1, of=i) for i in range(1000, 1020)],
    ]
    cycles = [
        make_reversal(*edge)
        for edge in [(1100, 1100), (1101, 1102), (1102, 1101), (1103, 1102)]
    ]
    amount_mismatches = [
        make_reversal(1200, of=1000, amount="9.99"),
        make_reversal(1201, of=1000, amount="10.01"),
    ]
    return make_raw_rows(
        chain + cycles + amount_mismatches, "2025-02-01", "feed/disputes"
    )


def _to_delimited_line(record: dict, delimiter: str) -> str:
    fields = [
        (text or "").replace('"', "").replace("\n", "") for text in record.values()
    ]
    return delimiter.join(f'"{text}"' if delimiter in text else text for text in fields)


def _make_landing_files(rng: random.Random) -> list[dict]:
    def make_lines(
        make_record: Callable, delimiter: str, count: int, line_ending: str = "\n"
    ) -> str:
        return "".join(
            _to_delimited_line(_perturb_record(make_record(rng), rng), delimiter)
            + line_ending
            for _ in range(count)
        )

    def make_merchants(count: int) -> list[dict]:
        return [_perturb_record(_random_merchant(rng), rng) for _ in range(count)]

    header = ",".join(TRANSACTIONS.columns)
    user_header = "|".join(USERS.columns)
    ragged_csv = f'a,b\n\t\n#note\n{"," * 9}\n"",""," x ","a\\"\n{"1," * 30000}\n{header}\nTOTAL,3'
    schema_mismatch = {
        "MERCHANT_ID": "MCH-00007",
        "status": True,
        "country": {"a": [1, None]},
        "x": 1,
    }
    file_contents = {
        "transactions/z.csv": f"\ufeff{header}\r\n"
        + make_lines(_random_transaction, ",", 150, "\r\n"),
        "transactions/a b+c%20.csv": f"\n  \n{header}\n"
        + make_lines(_random_transaction, ",", 150, "\n \n"),
        "transactions/day=1/old.csv": f"{header}\r"
        + make_lines(_random_transaction, ",", 50, "\r"),
        "transactions/ragged.csv": f"only,two\n{ragged_csv}",
        "transactions/header.csv": header,
        "transactions/empty.csv": "",
        "users/one.txt": f"{user_header}\n"
        + make_lines(_random_user, "|", 60)
        + 'a|"b|c"\n',
        "merchants/list.json": json.dumps(
            [*make_merchants(25), schema_mismatch, {}], indent=2
        ),
        "merchants/two values.json": "\n".join(map(json.dumps, make_merchants(2))),
        "merchants/cut.json": json.dumps(make_merchants(3), indent=1)[:-30],
        "merchants/mixed.json": json.dumps([*make_merchants(1), 5]),
        "merchants/hole.json": json.dumps([*make_merchants(1), None]),
        "merchants/none.json": "[]",
        "merchants/blank.json": " \n",
        "merchants/lines.jsonl": "\r\n".join(
            [
                *map(
                    json.dumps,
                    [
                        *make_merchants(20),
                        make_merchants(2),
                        [],
                        schema_mismatch,
                        None,
                        7,
                    ],
                ),
                "",
                '{"a": "cu',
                "{}",
            ]
        ),
        "merchants/escape.jsonl": '{"merchant_id":"x","status":"\\q,"country":"PE"}\n{\'a\': 1}',
        "elsewhere/notes.csv": "a\nb\n",
    }
    return [
        {
            "source_file": name,
            "file_text": text,
            "landed_at": datetime(2025, 1, 1, microsecond=i),
        }
        for i, (name, text) in enumerate(file_contents.items())
    ]


def _make_flow_events(rng: random.Random) -> list[dict]:
    def random_count() -> object:
        return rng.choice([0, 3, 32, 1000, "17", "n/a", None, 2.5, True, [1]])

    def random_expectations() -> object:
        expectations = [
            {
                "name": name,
                "passed_records": random_count(),
                "failed_records": random_count(),
                "a": "ñ ",
            }
            for name in rng.sample(
                ["valid_amount", "VALID_AMOUNT", "valid_email", None], 2
            )
        ]
        return rng.choice(
            [
                expectations,
                expectations,
                [*expectations, {}, 5, None],
                [],
                None,
                {"name": "x"},
                "a",
                7,
            ]
        )

    def random_details() -> str | None:
        progress = {
            "metrics": {"num_output_rows": random_count()},
            "data_quality": {"expectations": random_expectations()},
        }
        state = {"state": rng.choice(["RUNNING", "COMPLETED", "FAILED", None])}
        document = {"flow_progress": progress, "update_progress": state}
        text = json.dumps(document, indent=rng.choice([None, 1]))
        return rng.choice([*[text] * 9, text[:-1], f"{text} x", f"[{text}]", "", None])

    flow_names = (
        "x.bronze.users",
        "users",
        "x.bronze.bronze_users_raw",
        "x.silver.users",
        "X.GOLD.A",
    )
    flow_names += ("silver_merchants", "gold_quarantine", "x.gold.a", "gold", "", None)
    event_times = [
        datetime(2025, 3, 9, 1) + timedelta(seconds=s)
        for s in (0, 0.4, 7200.9, 7201, 9e4)
    ]
    events = []
    for event_id in range(500):
        origin = {
            "update_id": f"run-{rng.randrange(120)}",
            "flow_name": rng.choice(flow_names),
        }
        event_types = [*["flow_progress", "update_progress"] * 3, "FLOW_PROGRESS", None]
        events.append(
            {
                "event_id": event_id,
                "event_time": rng.choice([*event_times, None]),
                "event_type": rng.choice(event_types),
                "origin": rng.choice([*[origin] * 10, dict.fromkeys(origin), None]),
                "severity": rng.choice(["INFO", "ERROR", "error", None]),
                "message": rng.choice(["", None, "text"]),
                "details": random_details(),
            }
        )
    return events + events[:40]


def make_source_entry(
    config_name: str, entry_no: int, source_name: str | None, **fields
) -> dict:
    """Build an active source config entry for the transaction files, with optional field overrides."""
    return {
        "config_name": config_name,
        "entry_no": entry_no,
        "source_name": source_name,
        "source_path": "transactions",
        "file_format": "csv",
        "header": True,
        "target_table": "landed",
        "checkpoint_path": "progress",
        "active": True,
    } | fields


def _make_source_configs() -> list[dict]:
    user_config = {
        "source_path": "users",
        "file_format": "txt",
        "delimiter": "|",
        "target_table": " ",
    }
    merchant_config = {
        "source_path": "merchants",
        "file_format": "json",
        "target_table": "../shops",
    }
    return [
        make_source_entry("prod", 10, "transactions"),
        make_source_entry(
            "prod", 20, "transactions", header=None, checkpoint_path=None
        ),
        make_source_entry("prod", 30, "\tUsers ", **user_config),
        make_source_entry("prod", 40, "merchants", **merchant_config),
        make_source_entry("prod", 50, "transactions", source_path="nothing/here"),
        make_source_entry("prod", 60, "disputes", file_format="xml", active=None),
        make_source_entry("_paused */ñ", 1, "users", active=False),
        make_source_entry("draft", 1, "disputes"),
        make_source_entry("draft", 3, None, file_format=None),
        make_source_entry("draft", 2, "users", source_path="", target_table=None),
        make_source_entry("", 7, " "),
        make_source_entry("", 5, "terminals"),
    ]


def _make_exchange_rates(rng: random.Random) -> list[dict]:
    return [
        {
            "rate_date": date(2024, 12, 1) + timedelta(7 * rng.randrange(15)),
            "currency": rng.choice([*words.CURRENCIES, " pen", "\tPEN", None]),
            "units_per_usd": rng.choice(
                [None, *map(Decimal, ("0", "-1", "0.3", "3.75", "4100"))]
            ),
            "published_at": datetime(2025, 4, rng.randrange(1, 3)),
        }
        for _ in range(300)
    ]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    memberships = [
        *[("both", group) for group in ("riesgo", "ingenieria", "riesgo")],
        *[("near miss", group) for group in ("Riesgo", "ingenieria ", None)],
        ("analyst", "riesgo"),
        ("auditor", "auditoria"),
        ("nobody", None),
        (None, "ingenieria"),
    ]
    return append_rows(
        data_dir,
        raw_transactions=_feed(_random_transaction, 130, rng) + _make_disputes(),
        raw_merchants=_feed(_random_merchant, 25, rng),
        raw_users=_feed(_random_user, 25, rng),
        landing_files=_make_landing_files(rng),
        flow_events=_make_flow_events(rng),
        exchange_rates=_make_exchange_rates(rng),
        source_configs=_make_source_configs(),
        group_members=[
            {"reader": reader, "group_name": group} for reader, group in memberships
        ],
    )
