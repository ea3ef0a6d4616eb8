"""Test monitoring and access control against hand-computed results. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.support.records import transaction, user
from tests.support.worked import make_event
from tillwatch.queries import access, monitoring


def _progress(output_rows: str, expectations: str) -> str:
    metrics = f'{{"num_output_rows": {output_rows}}}'
    quality = f'{{"expectations": {expectations}}}'
    return f'{{"flow_progress": {{"metrics": {metrics}, "data_quality": {quality}}}}}'


EXPECTATION_RESULTS_JSON = (
    '[{"passed_records": "2", "name": "a b", "failed_records": 1}, {"name": "c"}]'
)
EVENTS = [
    *[make_event(1, _progress('"5"', EXPECTATION_RESULTS_JSON))] * 2,
    make_event(2, _progress("1.5", "[ ]"), "x.gold_kpis"),
    make_event(3, _progress("7", "null"), None, event_time=None),
    make_event(4, _progress("9", EXPECTATION_RESULTS_JSON), event_type="FLOW_PROGRESS"),
]
GROUP_MEMBERSHIPS = [
    {"reader": reader, "group_name": group}
    for reader, group in [
        ("ana", "riesgo"),
        ("ana", "riesgo"),
        ("eva", "riesgo"),
        ("eva", "ingenieria"),
        ("ivo", "auditoria"),
        ("uma", "Ingenieria"),
        (None, "ingenieria"),
    ]
]


def test_event_log_snapshot_preserves_duplicates_and_nulls(case):
    dataset = case(
        flow_events=[
            *[make_event(1, "{")] * 2,
            make_event(2, None, origin=None, event_time=None),
        ]
    )
    assert dataset.lines(
        monitoring.event_log_snapshot, "event_id event_time origin.* details"
    ) == [
        *["1 2025-01-01 23:59:00 run silver.users {"] * 2,
        "2 - - - -",
    ]


def test_expectation_results_use_compact_json_and_exclude_nulls(case):
    compact_json = (
        '[{"passed_records":"2","name":"a b","failed_records":1},{"name":"c"}]'
    )
    assert case(flow_events=EVENTS).lines(monitoring.obs_quality_expectations) == [
        *[f"2025-01-01 23:59:00 silver.users {compact_json}"] * 2,
        "2025-01-01 23:59:00 x.gold_kpis []",
    ]


def test_expectation_trend_includes_duplicates_and_defaults_missing_counts_to_zero(
    case,
):
    assert case(flow_events=EVENTS).lines(monitoring.obs_expectation_trend) == [
        "silver.users a b 2025-01-01 2 4 2 0.3333",
        "silver.users c 2025-01-01 2 0 0 -",
    ]


def test_observability_job_reports_each_object(case):
    invalid_records = [transaction(1, amount="0")] * 2 + [transaction(2, channel=None)]
    assert case(flow_events=EVENTS, transactions=invalid_records).lines(
        monitoring.observability_run
    ) == [
        "event_log_snapshot 5 -",
        "obs_quality_expectations 3 -",
        "obs_quarantine_rejections 2 3",
        "obs_records_by_layer 3 17",
    ]


@pytest.mark.parametrize(
    ("query", "shown", "wanted"),
    [
        (monitoring.obs_records_by_layer, "processed_records", ["100"]),
        (monitoring.obs_quality_expectations, "expectations", ["[]"]),
        (monitoring.obs_expectation_trend, "rule_name", []),
        (monitoring.obs_run_history, "final_state output_rows", ["- 100"]),
    ],
)
def test_malformed_event_details_are_ignored(case, query, shown, wanted):
    def make_malformed_variants(text: str) -> list[str]:
        unescaped_tab_json = text.replace("{", '{"note": "a\tb", ', 1)
        return [
            text.replace('"', "'"),
            unescaped_tab_json,
            text[:-1],
            f"{text} x",
            f"{text},0] x",
        ]

    state_json = '{"update_progress": {"state": "COMPLETED"}}'
    valid_edge_case_json = _progress("100", "[]").replace(
        "{", '{"a": "it\'s \\"",\n\t"a": 2, ', 1
    )
    events = [
        make_event(0, valid_edge_case_json),
        *(
            make_event(i, details)
            for i, details in enumerate(
                make_malformed_variants(_progress("7", EXPECTATION_RESULTS_JSON)), 10
            )
        ),
        *(
            make_event(i, details, event_type="update_progress")
            for i, details in enumerate(make_malformed_variants(state_json), 20)
        ),
    ]
    assert case(flow_events=events).lines(query, shown) == wanted


def test_users_are_unmasked_for_engineering_masked_for_risk_and_hidden_from_others(
    case,
):
    dataset = case(users=[user(1, segment=None)], group_members=GROUP_MEMBERSHIPS)
    assert dataset.lines(access.secured_users_read) == [
        "ana USR-000001 ***MASKED*** ***MASKED*** ***MASKED*** ***MASKED*** PE - 2020-01-01",
        "eva USR-000001 Person 1 DOC1 person1@mail.example +999000000001 PE - 2020-01-01",
    ]


def test_row_filter_policies_differ_for_risk_and_audit_groups(case):
    users = [
        user(1),
        user(1, country=" ar"),
        user(2, country="BR"),
        user(3, country=None),
        user(4),
    ]
    assert case(users=users, group_members=GROUP_MEMBERSHIPS).lines(
        access.row_filter_policy_comparison
    ) == [
        "ana by_country 3 2 False",
        "ana open 5 0 False",
        "eva by_country 5 0 True",
        "eva open 5 0 True",
        "ivo by_country 0 5 False",
        "ivo open 5 0 False",
        "uma by_country 0 5 False",
        "uma open 0 5 False",
    ]


def test_access_report_covers_all_25_objects_per_reader(case):
    lines = case(group_members=GROUP_MEMBERSHIPS).lines(access.reader_table_access)
    authorized_readers = [
        line.split()[0] for line in lines if line.split()[3] == "True"
    ]
    assert len(lines) == 100
    assert [
        authorized_readers.count(reader) for reader in ("ana", "eva", "ivo", "uma")
    ] == [18, 25, 15, 0]
    assert {line.split()[0] for line in lines if line.split()[4] == "True"} == {"eva"}
    assert [line for line in lines if not line.endswith("False False")] == [
        "ana gold dim_user True False True False",
        "ana silver quarantine_consolidated True False True False",
        "ana silver quarantine_users True False True False",
        "ana silver silver_users True False True True",
        "ivo gold dim_user True False True False",
    ]
