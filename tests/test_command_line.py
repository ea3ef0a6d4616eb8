"""End-to-end CLI tests simulating two days of scheduled runs. All personal data is synthetic."""

from __future__ import annotations

import json
import re
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support.records import (
    merchant,
    make_reversal,
    transaction,
    transaction_id,
    user,
)
from tillwatch.cli import main
from tillwatch.jobs.names import MONITORING_VIEWS, SERVED_OBJECTS, object_name
from tillwatch.jobs.serving import create_reader_session, table_access
from tillwatch.plans.access import AUDIT, ENGINEERING, MASK, RISK
from tillwatch.queries import all_queries
from tillwatch.storage.lakehouse import Lakehouse


class CliHarness:
    """Test harness that runs CLI commands against a landing directory and a lakehouse."""

    def __init__(self, root: Path) -> None:
        self.landing = root / "landing"
        self.lake = root / "lake"
        self._outputs = (root / f"output-{i}" for i in count())

    def deliver(
        self, name: str, records: list[dict], delimiter: str | None = None
    ) -> None:
        if delimiter is None:
            lines = map(json.dumps, records)
        else:
            rows = [records[0].keys(), *[record.values() for record in records]]
            lines = (delimiter.join(text or "" for text in row) for row in rows)
        (self.landing / name).write_text("\n".join(lines))

    def _result(self, *args: str) -> list[dict]:
        output_dir = next(self._outputs)
        main(["--output", str(output_dir), *args])
        return pq.read_table(output_dir).to_pylist()

    def run(self, command: str, *options: str) -> list[dict]:
        if command.startswith("ingest"):
            options += ("--landing", str(self.landing))
        return self._result(command, "--lake", str(self.lake), *options)

    def report(self, name: str) -> list[dict]:
        return self._result("query", name, "--data", str(self.lake))

    def ask(self, group: str, statement: str) -> list[tuple]:
        rows = self.run("sql", "--group", group, statement)
        return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> CliHarness:
    harness = CliHarness(tmp_path_factory.mktemp("site"))
    main(["setup", "--landing", str(harness.landing)])
    padded_date_txn = transaction(3, transaction_date=" 2025-01-01")
    harness.deliver(
        "transactions/1.csv",
        [transaction(1), transaction(2, amount="?"), padded_date_txn],
        ",",
    )
    invalid_users = [
        user(2, phone="none"),
        {"user_id": "cut off"},
        user(3, full_name="Person|3"),
    ]
    harness.deliver("users/1.txt", [user(1), *invalid_users], "|")
    harness.run("ingest", "--bad-records")
    for command in ("create-star", "publish-changes", "reprocess"):
        harness.run(command)
    main(["publish", "--lake", str(harness.lake), "--environment", "site"])

    harness.deliver(
        "transactions/2.csv", [make_reversal(4, of=1), transaction(1, amount="99")], ","
    )
    harness.deliver("merchants/2.jsonl", [merchant(1, status="suspendido")])
    for command in ("ingest", "refresh-star", "alerts", "observe"):
        harness.run(command)
    return harness


@pytest.mark.parametrize(
    "table", ["risk_kpis", "fact_transactions", "mv_daily_reversal_rate"]
)
def test_totals_include_both_days_and_reprocessed_row(site, table):
    statement = (
        f"SELECT transaction_count, total_amount, reversal_rate FROM gold_{table}"
    )
    assert site.ask(RISK, statement) == [(3, 30, 0.3333)]


def test_rebuild_matches_incremental_and_change_feed_spans_unpublished_versions(site):
    summary_sql = (
        "SELECT * EXCEPT (gold_processing_timestamp) FROM gold_user_channel_summary"
    )
    incremental_rows = site.ask(AUDIT, summary_sql)
    site.run("rebuild-gold")
    assert site.ask(AUDIT, summary_sql) == incremental_rows
    changes = {row["change_type"]: row for row in site.run("publish-changes")}
    preimage = changes.pop("update_preimage")
    postimage = changes.pop("update_postimage")
    assert (preimage["transaction_count"], preimage["merchant_name"]) == (1, None)
    assert (postimage["transaction_count"], postimage["merchant_name"]) == (3, "Shop 1")
    assert not changes


def test_alert_tables_reflect_silver_updates(site):
    pairs = site.ask(RISK, "SELECT reversal_id, payment_id FROM gold_reversal_pairs")
    assert pairs == [(transaction_id(4), transaction_id(1))]
    assert site.ask(RISK, "SELECT count(*) AS n FROM gold_watchlist_alerts") == [(3,)]
    assert site.ask(
        RISK, "SELECT max(amount) AS m FROM silver_latest_transactions"
    ) == [(99,)]


def test_auditors_can_query_run_metrics(site):
    statement = "SELECT layer, sum(processed_records) AS rows FROM obs_records_by_layer GROUP BY 1"
    assert dict(site.ask(AUDIT, statement))["Bronze"] == 10
    assert [run["final_state"] for run in site.report("obs_run_history")] == [
        "COMPLETED"
    ] * 2


def test_reports_run_against_lakehouse_tables(site):
    assert [row["outcome"] for row in site.report("reversal_matching")] == ["full"]
    assert [
        row["differing_fields"] for row in site.report("conflicting_duplicates")
    ] == ["amount"]
    assert [
        row["active_days"] for row in site.report("declared_vs_calculated_risk")
    ] == [1]
    assert (
        sum(row["rejected_records"] for row in site.report("obs_quarantine_rejections"))
        == 5
    )


def test_pii_is_masked_except_for_engineering(site):
    assert site.ask(ENGINEERING, "SELECT full_name FROM silver_users") == [
        ("Person 1",)
    ]
    assert site.ask(RISK, "SELECT full_name FROM silver_users") == [(MASK,)]
    assert site.ask(AUDIT, "SELECT email FROM gold_dim_user") == [(MASK,)]
    views = [name for _, name, _ in site.ask(RISK, "SHOW VIEWS")]
    all_views_sql = " UNION ALL ".join(
        f"SELECT to_json(struct(*)) AS row FROM {v}" for v in views
    )
    visible_data = str(site.ask(RISK, all_views_sql)).lower()
    assert "invalid_phone" in visible_data and transaction_id(2).lower() in visible_data
    assert "person" not in visible_data and "+999" not in visible_data


@pytest.mark.parametrize(
    ("group", "statement"),
    [
        (AUDIT, "SELECT * FROM silver_users"),
        (RISK, "SELECT * FROM bronze_users"),
        (RISK, "SELECT * FROM bad_records_users"),
        (RISK, "SELECT _record_hash FROM silver_users"),
        (RISK.upper(), "SELECT * FROM gold_risk_kpis"),
    ],
)
def test_readers_cannot_query_tables_or_columns_without_grant(site, group, statement):
    assert site.ask(ENGINEERING, statement.replace("*", "1 AS one"))
    with pytest.raises(AnalysisException):
        site.ask(group, statement)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT email FROM parquet.`{lake}/bronze/users/batch-00000000`",
        "CREATE TEMPORARY VIEW mine USING parquet OPTIONS (path '{lake}/bronze/users/*')",
        "SELECT (SELECT max(email) FROM site_silver.silver_users) AS email",
        "SELECT email FROM IDENTIFIER('site_bronze.' || 'bronze_users')",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.dir') AS folder",
        "SET spark.sql.runSQLOnFiles = true",
    ],
)
def test_readers_cannot_bypass_restricted_views(site, statement):
    with pytest.raises((AnalysisException, PermissionError)):
        site.ask(RISK, statement)


def test_access_report_matches_effective_permissions(spark, site):
    lake = Lakehouse(spark, site.lake)
    groups = (ENGINEERING, RISK, AUDIT, "other")
    sessions = {group: create_reader_session(lake, [group]) for group in groups}
    views = {object_name(name): name.replace(".", "_") for name in SERVED_OBJECTS}
    views |= {name: name for name in MONITORING_VIEWS}
    members_df = spark.createDataFrame(
        zip(groups, groups), "reader string, group_name string"
    )
    for row in table_access(members_df).collect():
        session = sessions[row.reader]
        view = views[row.table_name]
        assert session.catalog.tableExists(view) == row.can_query
        if row.can_query:
            assert (MASK in str(session.table(view).collect())) == row.is_masked


def test_new_session_reads_current_tables_from_catalog(spark, site):
    new_session = spark.newSession()
    for table in ("site_gold.gold_risk_kpis", "site_gold.fact_transactions"):
        assert new_session.sql(f"SELECT transaction_count FROM {table}").collect() == [
            (3,)
        ]
    rejections_sql = (
        "SELECT sum(rejected_records) FROM site_observability.obs_quarantine_rejections"
    )
    assert new_session.sql(rejections_sql).first()[0] == 5


def test_source_config_from_setup_ingests_same_files(site):
    main(["setup", "--landing", str(site.landing)])
    report = site.run("ingest-listed", "--bad-records")
    row_counts = {row["source_name"]: row["row_count"] for row in report}
    assert row_counts == {"transactions": 5, "merchants": 1, "users": 4}
    bad_lines = pq.read_table(site.landing / "bad_records" / "users")[
        "raw_text"
    ].to_pylist()
    assert len(bad_lines) == 2 and "cut off" in bad_lines


def test_superseded_versions_are_listed_but_not_deleted(site, capsys):
    site.run("refresh-star", "--objects", "dim_date")
    site.run("create-star")
    site.run("compact", "--tables", "bronze.transactions")
    main(["superseded", "--lake", str(site.lake)])
    superseded_dirs = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert site.lake / "gold" / "dim_date" / "v00000000" in superseded_dirs
    assert site.lake / "bronze" / "transactions" / "batch-00000000" in superseded_dirs
    assert all(path.exists() for path in superseded_dirs)


def test_queries_are_listed_and_run_by_name(spark, odd_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "dim_channel", "--data", odd_dir])
    assert "Canal Web" in capsys.readouterr().out


def test_documentation_lists_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^- `(\w+)`", query_docs, re.MULTILINE) == list(all_queries())
