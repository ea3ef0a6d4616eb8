"""Pipeline run monitoring, based on a data directory's event log and quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import observability as job
from tillwatch.plans import monitoring
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.lakehouse import Lakehouse


def event_log_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy the event log unchanged to a snapshot table."""
    return job.snapshot_event_log(
        Lakehouse(spark, lake_dir), load_layers(spark, data_dir).events()
    )


def obs_records_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of records written per day, dataset and layer."""
    record_counts = monitoring.count_records_by_layer(
        load_layers(spark, data_dir).events()
    )
    return job.publish_view(job.RECORDS_BY_LAYER, record_counts)


def obs_quarantine_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of rejected records per day, source and reason."""
    rejections = monitoring.count_quarantine_rejections(
        load_layers(spark, data_dir).quarantine()
    )
    return job.publish_view(job.QUARANTINE_REJECTIONS, rejections)


def obs_quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of data-quality expectation results per batch."""
    expectations = monitoring.extract_quality_expectations(
        load_layers(spark, data_dir).events()
    )
    return job.publish_view(job.QUALITY_EXPECTATIONS, expectations)


def obs_expectation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expectation's daily failure rate, to detect degrading feed quality."""
    return monitoring.compute_expectation_trend(load_layers(spark, data_dir).events())


def obs_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration, outcome and volume of each run, flagging runs over two hours."""
    return monitoring.build_run_history(load_layers(spark, data_dir).events())


def observability_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Snapshot the event log, publish the three monitoring views, and report their row counts."""
    lake = Lakehouse(spark, lake_dir)
    layers = load_layers(spark, data_dir)
    quarantine = lake.snapshot("silver.rebuilt_quarantine").replace(layers.quarantine())
    return job.publish_monitoring(lake, layers.events(), quarantine)
