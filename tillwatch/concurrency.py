"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run tasks in a thread pool and return their results in input order.

    All tasks finish before the first failure is raised.
    """
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers or max(len(wrapped_tasks), 1)) as pool:
        futures = [pool.submit(task) for task in wrapped_tasks]
    return [future.result() for future in futures]
