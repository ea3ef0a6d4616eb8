"""Monitoring views over the run event log and the quarantine.

The three published views are defined as SQL over a named table so they can be stored in a catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get_json_object,
    inline,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import seconds_between
from tillwatch.functions.json_text import (
    extract_integer,
    extract_json,
    parse_json_array,
    valid_json_or_null,
)

# LIKE patterns for each layer's flow names; the first matching layer is used. Since `_` matches
# any single character, '%silver_users' also matches 'x.silver.users'.
LAYER_PATTERNS = {
    "Bronze": (
        "%bronze.transactions",
        "%bronze.merchants",
        "%bronze.users",
        "transactions",
        "merchants",
        "users",
    ),
    "Silver": (
        "%silver_transactions",
        "%silver_merchants",
        "%silver_users",
        "%quarantine%",
    ),
    "Gold": ("%gold_%",),
}
RUN_TIME_LIMIT_SECONDS = 7200

_OUTPUT_ROWS_PATH = "$.flow_progress.metrics.num_output_rows"
_DROPPED_RECORDS_PATH = "$.flow_progress.data_quality.dropped_records"
_EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
_RUN_STATE_PATH = "$.update_progress.state"


def _event_details_sql(event_type: str) -> str:
    return f"if(event_type = '{event_type}', {valid_json_or_null('details')}, NULL)"


def _flow_progress_sql(events: str) -> str:
    return f"""
        SELECT event_time, to_date(event_time) AS event_date, origin.flow_name AS dataset_name,
            {valid_json_or_null("details")} AS details
        FROM {events}
        WHERE event_type = 'flow_progress'
    """


def records_by_layer_sql(
    events: str, layer_patterns: Mapping[str, Sequence[str]] = LAYER_PATTERNS
) -> str:
    when_clauses = " ".join(
        f"WHEN dataset_name LIKE ANY ({', '.join(map(repr, patterns))}) THEN {layer!r}"
        for layer, patterns in layer_patterns.items()
    )
    return f"""
        SELECT CASE {when_clauses} ELSE 'Other' END AS layer, dataset_name, event_date,
            sum({extract_integer("details", _OUTPUT_ROWS_PATH)}) AS processed_records
        FROM ({_flow_progress_sql(events)})
        GROUP BY dataset_name, event_date
    """


def quarantine_rejections_sql(quarantine: str) -> str:
    return f"""
        SELECT source_name, rejection_reason, to_date(processing_timestamp) AS rejection_date,
            count(*) AS rejected_records
        FROM {quarantine}
        GROUP BY ALL
    """


def quality_expectations_sql(events: str) -> str:
    # The generator blocks predicate pushdown, which would parse each event a second time.
    return f"""
        SELECT event_time, dataset_name, expectations
        FROM ({_flow_progress_sql(events)})
        LATERAL VIEW explode(array({extract_json("details", _EXPECTATIONS_PATH)})) AS expectations
        WHERE expectations IS NOT NULL
    """


def _run_sql(df: DataFrame, build_sql: Callable[[str], str]) -> DataFrame:
    return df.sparkSession.sql(build_sql("{rows}"), rows=df)


def _select_flow_progress(events: DataFrame) -> DataFrame:
    return _run_sql(events, _flow_progress_sql)


def count_records_by_layer(
    events: DataFrame, layer_patterns: Mapping[str, Sequence[str]] = LAYER_PATTERNS
) -> DataFrame:
    """Count the rows written per dataset and day, inferring the layer from the dataset name."""
    return _run_sql(
        events, lambda table_name: records_by_layer_sql(table_name, layer_patterns)
    )


def count_quarantine_rejections(quarantine: DataFrame) -> DataFrame:
    """Count rejected records per source, reason and day."""
    return _run_sql(quarantine, quarantine_rejections_sql)


def extract_quality_expectations(events: DataFrame) -> DataFrame:
    """Extract the expectation results reported by each batch as a JSON string."""
    return _run_sql(events, quality_expectations_sql)


def _reported_count_sql(field_name: str) -> str:
    return f"coalesce({extract_integer('result', f'$.{field_name}')}, 0)"


def compute_expectation_trend(events: DataFrame) -> DataFrame:
    """Compute each rule's daily failure rate per dataset."""
    rule_name = get_json_object("result", "$.name").alias("rule_name")
    failed = col("failed_records").cast("decimal(20,0)")
    failure_rate = F.round(try_divide(failed, failed + col("passed_records")), 4)
    return (
        _select_flow_progress(events)
        .withColumn(
            "result",
            explode(parse_json_array(extract_json("details", _EXPECTATIONS_PATH))),
        )
        .groupBy("dataset_name", rule_name, "event_date")
        .agg(
            count("*").alias("report_count"),
            F.sum(expr(_reported_count_sql("passed_records"))).alias("passed_records"),
            F.sum(expr(_reported_count_sql("failed_records"))).alias("failed_records"),
        )
        .withColumn("failure_rate", failure_rate.cast("double"))
    )


def build_run_history(
    events: DataFrame, time_limit_seconds: int = RUN_TIME_LIMIT_SECONDS
) -> DataFrame:
    """Summarize each run's duration, final state and row count, ignoring duplicate events."""
    run_events = (
        events.filter("origin.update_id IS NOT NULL")
        .select(
            "event_id",
            "event_time",
            "origin.update_id",
            expr("severity = 'ERROR' AS is_error"),
            get_json_object(
                expr(_event_details_sql("update_progress")), _RUN_STATE_PATH
            ).alias("state"),
            expr(
                extract_integer(_event_details_sql("flow_progress"), _OUTPUT_ROWS_PATH)
            ).alias("rows"),
        )
        .distinct()
    )
    state_sort_key = when(isnotnull("state"), struct("event_time", "event_id"))
    duration = seconds_between(F.min("event_time"), F.max("event_time"))
    return run_events.groupBy("update_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        duration.alias("duration_seconds"),
        (duration > time_limit_seconds).alias("over_time_limit"),
        max_by("state", state_sort_key).alias("final_state"),
        count_if("is_error").alias("error_events"),
        coalesce(F.sum("rows"), lit(0)).alias("output_rows"),
    )


def aggregate_feed_flows(events: DataFrame) -> DataFrame:
    """Aggregate daily metrics for each feed's bronze, silver and quarantine flows.

    A feed with any events on a given day gets all three rows, so an idle flow reports zero.
    """
    flow_pattern = r"\A(bronze\.|silver\.quarantine_|silver\.(?!quarantine\z))(.+)\z"
    failed_checks_sql = f"aggregate(results, 0L, (total, result) -> total + {_reported_count_sql('failed_records')})"

    def aggregate_flow(prefix: str, has_quality_checks: bool = False) -> Column:
        def sum_metric(metric: str, is_applicable: bool = True) -> Column:
            sum_sql = f"coalesce(sum({metric}) FILTER (WHERE prefix = '{prefix}'), 0)"
            return expr(sum_sql if is_applicable else "bigint(NULL)").alias(metric)

        return struct(
            concat(lit(prefix), "feed").alias("flow_name"),
            "event_date",
            sum_metric("output_rows"),
            sum_metric("dropped_records", has_quality_checks),
            sum_metric("failed_checks", has_quality_checks),
        )

    flows = array(
        aggregate_flow("bronze."),
        aggregate_flow("silver.", True),
        aggregate_flow("silver.quarantine_"),
    )
    return (
        _select_flow_progress(events)
        .filter(col("dataset_name").rlike(flow_pattern))
        .withColumn(
            "results",
            parse_json_array(f"get_json_object(details, '{_EXPECTATIONS_PATH}')"),
        )
        .withColumns(
            {
                "prefix": regexp_extract("dataset_name", flow_pattern, 1),
                "feed": regexp_extract("dataset_name", flow_pattern, 2),
                "output_rows": expr(extract_integer("details", _OUTPUT_ROWS_PATH)),
                "dropped_records": expr(
                    extract_integer("details", _DROPPED_RECORDS_PATH)
                ),
                "failed_checks": expr(failed_checks_sql),
            }
        )
        .groupBy("feed", "event_date")
        .agg(flows.alias("flows"))
        .select(inline("flows"))
    )
