"""Predefined jobs and reports over a data directory: ``query(spark, data_dir) -> DataFrame``.

The data directory layout is described in :mod:`tillwatch.sources.tables`. Reports also accept a
lakehouse root as ``data_dir``, in which case they read from the stored layers. Queries that write
tables take a ``lake_dir``. If it is omitted, they use a temporary lakehouse in the cluster's shared
checkpoint directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.queries import (
    access,
    audits,
    gold,
    ingestion,
    investigations,
    models,
    monitoring,
    silver,
    star,
    streams,
    upkeep,
)

QUERY_MODULES = (
    ingestion,
    silver,
    gold,
    star,
    upkeep,
    audits,
    monitoring,
    access,
    investigations,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
