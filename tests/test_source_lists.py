"""Test validation of entire source lists and config-driven ingestion of each entry."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace

import pytest

from tests.support import plain_readers
from tests.support.compare import assert_rows_equal
from tests.support.odd_data import make_source_entry
from tests.support.records import read_table_rows
from tillwatch.feeds import get_feed
from tillwatch.jobs.listed_ingestion import ingest_listed_sources
from tillwatch.queries.ingestion import (
    config_driven_ingestion,
    landing_zone_setup_run,
    source_config_validation,
)
from tillwatch.sources.landing import TRANSACTION_FILES, LandingZone
from tillwatch.sources.source_lists import SourceListError, load_active_entries
from tillwatch.storage.location import Location
from tillwatch.storage.tables import AppendTable


def test_first_failed_check_determines_validation_result(spark, odd_dir):
    assert sorted(source_config_validation(spark, odd_dir).collect()) == [
        ("", 2, "unknown_source", 5, None),
        ("_paused */ñ", 0, "no_active_source", None, None),
        ("draft", 3, "incomplete", 2, "source_path,target_table"),
        ("prod", 5, "ok", None, None),
    ]


def _expected_summary(entry: dict, files: list[dict]) -> dict:
    feed = get_feed(entry["source_name"])
    delimiter = None if entry["file_format"] == "json" else entry["delimiter"] or ","
    has_header = bool(entry["header"])
    raw_rows = plain_readers.parse_raw_rows(
        files, feed, entry["source_path"], delimiter, has_header
    )
    bronze_rows = [plain_readers.to_bronze_row(row, feed) for row in raw_rows]
    return {
        "entry_no": entry["entry_no"],
        "source_name": feed.name,
        "target_table": entry["target_table"],
        "file_count": len({row["_source_file"] for row in bronze_rows}),
        "row_count": len(bronze_rows),
        "distinct_records": len({row["_record_hash"] for row in bronze_rows}),
    }


def test_each_active_entry_is_ingested_once_with_its_read_options(
    spark, data_dir, tmp_path
):
    files = read_table_rows(data_dir, "landing_files")
    entries = read_table_rows(data_dir, "source_configs")
    active_entries = [
        entry for entry in entries if entry["config_name"] == "prod" and entry["active"]
    ]
    for _ in range(2):
        report_df = config_driven_ingestion(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            report_df, [_expected_summary(entry, files) for entry in active_entries]
        )
    assert (tmp_path / active_entries[0]["checkpoint_path"]).is_dir()


@pytest.mark.parametrize("config_name", ["draft", "_paused */ñ", "", "missing"])
def test_invalid_source_list_fails_before_ingestion(
    spark, odd_dir, tmp_path, config_name
):
    with pytest.raises(SourceListError):
        config_driven_ingestion(spark, odd_dir, str(tmp_path), config_name)
    assert not (tmp_path / "bronze").exists()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (json.dumps(make_source_entry("", 1, "users")), "not a JSON list"),
        ('[{"active": true', "not a JSON list"),
        ("[] []", "not a JSON list"),
        ("", "source list"),
        ("[]", "no_active_source"),
        (
            json.dumps([5, None, make_source_entry("", 1, "users", active="true")]),
            "no_active_source",
        ),
        (
            json.dumps([make_source_entry("", 1, "users", file_format="xml")]),
            "unknown format",
        ),
    ],
)
def test_invalid_source_list_raises_descriptive_error(spark, tmp_path, text, complaint):
    (tmp_path / "sources_mine.json").write_text(text)
    with pytest.raises(SourceListError, match=complaint):
        load_active_entries(Location(spark, tmp_path), "mine")


def test_bad_records_are_written_to_configured_path(spark, lake, tmp_path):
    for folder in ("metadata", "transactions"):
        (tmp_path / folder).mkdir()
    entry = make_source_entry(
        "", None, "transactions", bad_records_path="unreadable/here"
    )
    (tmp_path / "metadata/sources_mine.json").write_text(
        json.dumps(["a comment", entry])
    )
    (tmp_path / "metadata/sources_other.json").write_text("someone else's broken list")
    (tmp_path / "transactions/a.csv").write_text("header\ntoo,short\n")

    landing_zone = LandingZone(spark, tmp_path)
    entries = load_active_entries(landing_zone.metadata, "mine")
    report_df = ingest_listed_sources(
        landing_zone, lake, entries, keep_bad_records=True
    )

    assert report_df.collect() == [(2, "transactions", "landed", 1, 1, 1)]
    bad_records_df = AppendTable(lake.root / "unreadable/here").read()
    assert bad_records_df.collect() == [
        ("transactions/a.csv", 2, "too_few_fields", 2, "too,short")
    ]


def test_setup_writes_absolute_paths_usable_by_multiple_lakehouses(
    spark, odd_dir, tmp_path
):
    files = read_table_rows(odd_dir, "landing_files")
    landing_dir = tmp_path / "landing zone"
    row_counts = Counter(
        row["source_file"]
        for raw_rows in plain_readers.parse_raw_tables(files).values()
        for row in raw_rows
    )
    expected = [
        {
            "source_file": file["source_file"],
            "source_name": name,
            "target_table": f"{name}_raw",
            "size_bytes": len(file["file_text"].encode()),
            "bronze_rows": row_counts[file["source_file"]],
        }
        for file in files
        for name in ("transactions", "merchants", "users")
        if file["source_file"].startswith(f"{name}/")
    ]
    for lake_name in ("one", "other"):
        assert_rows_equal(
            landing_zone_setup_run(
                spark, odd_dir, str(tmp_path / lake_name), str(landing_dir)
            ),
            expected,
        )
    entry = json.loads((landing_dir / "metadata/sources_standard.json").read_text())[0]
    assert entry["checkpoint_path"] == f"file:{landing_dir}/checkpoints/transactions"
    assert (
        len(list((landing_dir / "checkpoints/transactions").glob("*/*/commits"))) == 2
    )


@pytest.mark.parametrize(
    "folder", ["/elsewhere", "../elsewhere", "{root}/../elsewhere", "{root}2"]
)
def test_source_outside_landing_zone_is_rejected(spark, tmp_path, folder):
    source = replace(TRANSACTION_FILES, folder=folder.format(root=tmp_path))
    with pytest.raises(ValueError, match="does not lie below"):
        LandingZone(spark, tmp_path).stream(source)
