"""Data-quality audits of the three feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import FEEDS, MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.operators.frames import union_with_label
from tillwatch.plans import audits, estimates, quarantine
from tillwatch.queries.inputs import load_layers


def _run_audit_per_feed(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    layers = load_layers(spark, data_dir)
    return union_with_label(
        {feed.name: audit(layers.bronze(feed), feed) for feed in FEEDS}, "source_name"
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for each of the 25 quality rules, using the first record per id."""
    return _run_audit_per_feed(spark, data_dir, audits.expectation_metrics)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per landing day: accepted, quarantined, duplicate or shadowed."""
    return _run_audit_per_feed(spark, data_dir, audits.layer_reconciliation)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates, and the fields whose updates silver discards."""
    return _run_audit_per_feed(spark, data_dir, audits.conflicting_duplicates)


def redelivered_records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use record hashes to find files and records that a source delivered more than once."""
    return _run_audit_per_feed(
        spark, data_dir, lambda bronze, _: audits.count_redeliveries(bronze)
    )


def delivery_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's rejection rate and flag the files that the source should resend."""
    return _run_audit_per_feed(spark, data_dir, audits.delivery_quality)


def rejected_original_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value that caused each rejection."""
    return _run_audit_per_feed(spark, data_dir, quarantine.original_values)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: nulls, blanks, maximum length and approximate distinct count."""
    return _run_audit_per_feed(spark, data_dir, estimates.field_profile)


def shadowed_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid transactions dropped as duplicates of an invalid record and never quarantined."""
    return audits.find_shadowed_records(
        load_layers(spark, data_dir).bronze(TRANSACTIONS), TRANSACTIONS
    )


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted transactions whose amount was likely misparsed when symbols were stripped."""
    return audits.find_misparsed_amounts(
        load_layers(spark, data_dir).bronze(TRANSACTIONS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction arrival delays and the number of past days affected per landing day."""
    return audits.summarize_late_arrivals(load_layers(spark, data_dir).transactions())


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day the transactions with a missing, rejected or late merchant or user record."""
    layers = load_layers(spark, data_dir)
    return audits.check_referential_integrity(
        layers.transactions(), layers.bronze(MERCHANTS), layers.bronze(USERS)
    )
