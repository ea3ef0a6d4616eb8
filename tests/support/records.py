"""Builders for raw records and data directories. All names and contact details are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import FEEDS, Feed
from tillwatch.plans.bronze import bronze_rows
from tillwatch.plans.silver import build_silver
from tillwatch.sources.source_lists import ENTRY_FIELDS
from tillwatch.sources.tables import SCHEMAS

_COLUMN_TYPES = {
    "record_no": pa.int64(),
    "entry_no": pa.int64(),
    "event_id": pa.int64(),
    "landed_at": pa.timestamp("us"),
    "event_time": pa.timestamp("us"),
    "published_at": pa.timestamp("us"),
    "rate_date": pa.date32(),
    "units_per_usd": pa.decimal128(18, 6),
    "header": pa.bool_(),
    "active": pa.bool_(),
    "origin": pa.struct({"update_id": pa.string(), "flow_name": pa.string()}),
}
TABLE_COLUMNS = {
    **{
        f"raw_{f.name}": [*f.columns, "source_file", "record_no", "landed_at"]
        for f in FEEDS
    },
    "landing_files": ["source_file", "landed_at", "file_text"],
    "flow_events": "event_id event_time event_type origin severity message details".split(),
    "source_configs": ["config_name", *ENTRY_FIELDS],
    "group_members": ["reader", "group_name"],
    "exchange_rates": ["rate_date", "currency", "units_per_usd", "published_at"],
}


def transaction_id(number: int) -> str:
    return f"TXN-20250101-{number:05d}"


def transaction(number: int, **fields: str | None) -> dict:
    """Build a valid, approved payment record with optional field overrides."""
    return {
        "transaction_id": transaction_id(number),
        "user_id": "USR-000001",
        "merchant_id": "MCH-00001",
        "channel": "web",
        "transaction_type": "pago",
        "amount": "10.00",
        "currency": "PEN",
        "transaction_date": "2025-01-01",
        "status": "aprobado",
        "reference_id": None,
    } | fields


def make_reversal(number: int, of: int, **fields: str | None) -> dict:
    return (
        transaction(number, transaction_type="reversa", reference_id=transaction_id(of))
        | fields
    )


def merchant(number: int, **fields: str | None) -> dict:
    return {
        "merchant_id": f"MCH-{number:05d}",
        "merchant_name": f"Shop {number}",
        "category": "retail",
        "country": "PE",
        "affiliation_date": "2020-01-01",
        "status": "activo",
        "risk_level": "bajo",
    } | fields


def user(number: int, **fields: str | None) -> dict:
    return {
        "user_id": f"USR-{number:06d}",
        "full_name": f"Person {number}",
        "document_id": f"DOC{number}",
        "email": f"person{number}@mail.example",
        "phone": f"+999{number:09d}",
        "country": "PE",
        "segment": "estandar",
        "registration_date": "2020-01-01",
    } | fields


def make_raw_rows(
    records: Iterable[dict], landed_at: str = "2025-01-02", name: str = ""
) -> list[dict]:
    """Add ingestion metadata to the records as if they came from a single source file."""
    metadata = {
        "source_file": name or landed_at,
        "landed_at": datetime.fromisoformat(landed_at),
    }
    return [
        record | metadata | {"record_no": record_no}
        for record_no, record in enumerate(records, start=1)
    ]


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _COLUMN_TYPES.get(column, pa.string())
            for column in TABLE_COLUMNS[name]
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_rows(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def create_bronze_df(
    spark: SparkSession, feed: Feed, raw_rows: Iterable[dict]
) -> DataFrame:
    return bronze_rows(create_df(spark, f"raw_{feed.name}", raw_rows), feed)


def create_silver_df(
    spark: SparkSession, feed: Feed, records: Iterable[dict]
) -> DataFrame:
    return build_silver(create_bronze_df(spark, feed, make_raw_rows(records)), feed)


def read_raw_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        f"raw_{feed.name}": read_table_rows(data_dir, f"raw_{feed.name}")
        for feed in FEEDS
    }


def split_at_cutoff(
    tables: dict[str, list[dict]], cutoff: datetime
) -> list[dict[str, list[dict]]]:
    """Split the raw tables into rows that landed before the cutoff and rows at or after it."""
    return [
        {
            name: [row for row in rows if (row["landed_at"] < cutoff) == before_cutoff]
            for name, rows in tables.items()
        }
        for before_cutoff in (True, False)
    ]
