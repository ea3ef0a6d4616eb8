"""Context managers for fault injection and Spark configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tillwatch.storage.location import Location


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_at(folder: str, *, after_publishing: bool) -> Iterator[None]:
    """Inject a crash just before or after ``folder`` is published, and assert that the job fails."""
    original_rename = Location.rename_to

    def rename_or_crash(staging: Location, target: Location) -> None:
        should_crash = target.path.endswith(folder)
        if after_publishing or not should_crash:
            original_rename(staging, target)
        if should_crash:
            raise RuntimeError("simulated crash")

    with patch.object(Location, "rename_to", rename_or_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output and assert that at least one stage is retried.

    Shuffle loss is injected at most once per job, so no stage exhausts its retries.
    """
    sc = spark.sparkContext
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def inject_shuffle_loss() -> bool:
        seen_job_ids, stage_retried = set(), False
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            stage_retried = stage_retried or any(
                stage.currentAttemptId for stage in stages
            )
        return stage_retried

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no stage had to be run again"
