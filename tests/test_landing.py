"""Bronze rows and bad records parsed from landing files match a pure Python reference parser."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from tests.support import plain_readers
from tests.support.compare import assert_rows_equal
from tests.support.faults import settings
from tests.support.records import create_df, read_table_rows
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.queries import ingestion
from tillwatch.sources.formats import Delimited
from tillwatch.sources.landing import TRANSACTION_FILES, LandingSource, LandingZone
from tillwatch.storage.text_files import write_files
from tillwatch.streaming.bronze import (
    create_bronze_flow,
    collect_bad_records,
    load_files,
)
from tillwatch.streaming.flow import AppendFlow


@pytest.mark.parametrize(
    ("query", "feed", "suffix"),
    [
        (ingestion.bronze_transactions_csv, TRANSACTIONS, ""),
        (ingestion.bronze_users_delimited, USERS, ""),
        (ingestion.bronze_merchants_json, MERCHANTS, ".json"),
        (ingestion.bronze_merchants_json_lines, MERCHANTS, ".jsonl"),
    ],
)
def test_bronze_matches_landing_file_records(spark, data_dir, query, feed, suffix):
    raw = plain_readers.parse_raw_tables(read_table_rows(data_dir, "landing_files"))[
        f"raw_{feed.name}"
    ]
    matching_rows = [row for row in raw if row["source_file"].endswith(suffix)]
    assert matching_rows
    assert_rows_equal(
        query(spark, data_dir),
        [plain_readers.to_bronze_row(row, feed) for row in matching_rows],
    )


def test_bronze_contains_all_raw_transactions(spark, data_dir):
    expected = [
        plain_readers.to_bronze_row(row, TRANSACTIONS) | {"record_no": row["record_no"]}
        for row in read_table_rows(data_dir, "raw_transactions")
    ]
    assert_rows_equal(ingestion.bronze_transactions_audit(spark, data_dir), expected)


def test_bad_records_capture_malformed_lines_and_documents(spark, data_dir):
    expected = plain_readers.bad_records(read_table_rows(data_dir, "landing_files"))
    assert expected
    assert_rows_equal(ingestion.landing_bad_records(spark, data_dir), expected)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "landing zone+ñ" / "transactions"
    folder.mkdir(parents=True)
    return folder


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_record_numbering_continues_across_file_splits(
    spark, lake, inbox, broadcast_limit
):
    lines = ["" if i % 7 == 0 else f"{i}" + "," * (8 + i % 2) for i in range(1, 3000)]
    text = "\n" * 2500 + "header\r\n" + "\r\n".join(lines)
    (inbox / "large.csv").write_text(text, newline="")
    files = [
        {"source_file": "transactions/large.csv", "file_text": text, "landed_at": None}
    ]
    zone = LandingZone(spark, inbox.parent)

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, small_split_conf):
        bronze_table = load_files(
            zone, TRANSACTION_FILES, create_bronze_flow(lake, TRANSACTIONS)
        )
        bad_records_table = collect_bad_records(
            zone, TRANSACTION_FILES, AppendFlow.into(lake, "bad.lines")
        )

    raw = plain_readers.parse_raw_tables(files)["raw_transactions"]
    positions = bronze_table.read().select("record_no", "transaction_id").collect()
    assert sorted(positions) == [
        (row["record_no"], row["transaction_id"]) for row in raw
    ]
    assert_rows_equal(bad_records_table.read(), plain_readers.bad_records(files))


def test_each_file_is_ingested_once_regardless_of_age(spark, lake, inbox):
    zone = LandingZone(spark, inbox.parent)
    flow = create_bronze_flow(lake, TRANSACTIONS)
    landing_times = {"new": datetime(2025, 3, 9, 2, 30), "old": datetime(2019, 1, 1)}
    (inbox / "_uploading.csv").write_text("header\nhalf a li")
    for name, landed_at in landing_times.items():
        (inbox / f"{name}.csv").write_text(f"header\n{name}\n")
        mtime = landed_at.replace(tzinfo=timezone.utc).timestamp()
        os.utime(inbox / f"{name}.csv", (mtime, mtime))
        load_files(zone, TRANSACTION_FILES, flow)

    bronze_df = load_files(zone, TRANSACTION_FILES, flow).read()
    assert sorted(bronze_df.select("transaction_id", "landed_at").collect()) == [
        *landing_times.items()
    ]
    assert bronze_df.filter("_ingestion_timestamp IS NULL").isEmpty()


@pytest.mark.parametrize("delimiter", [";", "\t", "\\", "||", "."])
def test_delimiter_is_treated_as_literal(spark, lake, inbox, delimiter):
    (inbox / "a.txt").write_text(delimiter.join(["a", f'"b{delimiter}c"', "", "d"]))
    source = LandingSource(
        TRANSACTIONS, "transactions", Delimited(delimiter, header=False)
    )
    bronze_table = load_files(
        LandingZone(spark, inbox.parent), source, create_bronze_flow(lake, TRANSACTIONS)
    )
    assert bronze_table.read().first()[:5] == ("a", f"b{delimiter}c", None, "d", None)


def test_restore_preserves_file_contents(spark, odd_dir, tmp_path):
    files = read_table_rows(odd_dir, "landing_files")
    LandingZone(spark, tmp_path).restore(create_df(spark, "landing_files", files))
    restored_contents = sorted(path.read_bytes() for path in tmp_path.rglob("*.landed"))
    assert restored_contents == sorted(file["file_text"].encode() for file in files)


def test_restore_preserves_file_name_and_landing_time(spark, lake, tmp_path):
    landing_times = {
        "transactions/_odd.csv": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "transactions/landed@5@a/landed@7@b.csv": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    edge_case_names = [
        "_retry/x.csv",
        ".dir/x.csv",
        "t_10:30.csv",
        "t.csv.gz",
        "a._COPYING_/b._COPYING_",
    ]
    edge_case_names += [
        "../../up.csv",
        "a//b/",
        "",
        "%2F +*[{\\\n.landed",
        "@/@",
        "ñ" * 250 + "/" + "x" * 250,
    ]
    landing_times |= {
        f"transactions/{name}": datetime(2025, 1, 1) for name in edge_case_names
    }
    files = [
        {"source_file": name, "landed_at": landed_at, "file_text": "header\nrecord"}
        for name, landed_at in landing_times.items()
    ]
    zone = LandingZone(spark, tmp_path / "landing")
    zone.restore(create_df(spark, "landing_files", files))
    bronze_df = load_files(
        zone, TRANSACTION_FILES, create_bronze_flow(lake, TRANSACTIONS)
    ).read()
    assert (
        dict(bronze_df.select("_source_file", "landed_at").collect()) == landing_times
    )


def test_restore_prevents_path_traversal(spark, tmp_path):
    files = [
        {
            "source_file": "../outside.csv",
            "file_text": "x",
            "landed_at": datetime(2025, 1, 1),
        }
    ]
    archive_df = create_df(spark, "landing_files", files)
    zone = LandingZone(spark, tmp_path / "landing")
    zone.restore(archive_df)
    with pytest.raises(Exception, match="does not lie below"):
        write_files(
            archive_df.select("source_file", "file_text"), zone.root, replace=False
        )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def _make_landing_files(text_by_path: dict[str, str]) -> list[dict]:
    return [
        {"source_file": path, "file_text": text, "landed_at": datetime(2025, 1, 1)}
        for path, text in text_by_path.items()
    ]


@pytest.mark.parametrize("length", [10, 30_000])
def test_malformed_quoting_is_parsed_consistently_across_line_lengths(
    spark, case, length
):
    # Synthetic lines, intentionally malformed.
    padding = "y" * length
    lines = [
        f'1,,,,,,,,,"note, {padding}',
        f'2,"b,c,d,e,f,g,h,i,{padding}',
        f'3,"a ""b"", c",x"y,"q"z,"",,,,,"note, {padding}"',
        "4" + "," * (length * 5 // 6 + 5),
    ]
    scenario = case(
        landing_files=_make_landing_files(
            {"transactions/a.csv": "\n".join(["header", *lines])}
        )
    )
    bronze_df = ingestion.bronze_transactions_csv(spark, scenario.data_dir)
    assert bronze_df.orderBy("transaction_id").select(
        TRANSACTIONS.columns
    ).collect() == [
        ("1", *[None] * 8, '"note'),
        ("2", '"b', *"cdefghi", padding),
        ("3", 'a "b", c', 'x"y', '"q"z', *[None] * 5, f"note, {padding}"),
        ("4", *[None] * 9),
    ]
    assert scenario.lines(
        ingestion.landing_bad_records, "line_no field_count raw_text"
    ) == [
        f"2 11 {lines[0]}",
        f"5 {len(lines[3])} {lines[3]}",
    ]


@pytest.mark.parametrize(
    ("query", "suffix"),
    [
        (ingestion.bronze_merchants_json, "json"),
        (ingestion.bronze_merchants_json_lines, "jsonl"),
    ],
)
def test_unquoted_json_numbers_preserve_original_text(case, query, suffix):
    valid_json = (
        '{"merchant_id": 12.50, "merchant_name": "a \\"1.0\\"", "category": 1e3, "status": true,'
        ' "country": 12345678901234567890.12, "affiliation_date": -0, "risk_level": [2.50, "3"]}'
    )
    malformed_json = {
        "a": '{"merchant_id": 01}',
        "b": "{1: 2}",
        "c": '{"merchant_id": 1.}',
    }
    text_by_name = {"_x/" + "n" * 198: valid_json, **malformed_json}
    text_by_path = {
        f"merchants/{name}.{suffix}": text for name, text in text_by_name.items()
    }
    assert case(landing_files=_make_landing_files(text_by_path)).lines(
        query, " ".join(MERCHANTS.columns)
    ) == [
        *["- - - - - - -"] * 3,
        '12.50 a "1.0" 1e3 12345678901234567890.12 -0 true [2.50,"3"]',
    ]
