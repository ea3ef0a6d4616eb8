"""Register tables in the session catalog so they can be queried without this library.

For example, ``gold.risk_kpis`` in the ``prod`` environment becomes ``prod_gold.gold_risk_kpis``, an
external Parquet table over its current data directories. Published tables are not masked, so apply
the same access controls as for the files. Open sessions need ``REFRESH TABLE`` after a run.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tillwatch.jobs.names import (
    CONSOLIDATED_QUARANTINE,
    QUALITY_EXPECTATIONS,
    QUARANTINE_REJECTIONS,
    RECORDS_BY_LAYER,
    SNAPSHOT_TABLE,
    object_name,
)
from tillwatch.plans import monitoring
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.tables import Table

PUBLISHED_LAYERS = ("bronze", "silver", "gold", "observability")
_VIEWS = {
    RECORDS_BY_LAYER: (SNAPSHOT_TABLE, monitoring.records_by_layer_sql),
    QUARANTINE_REJECTIONS: (
        CONSOLIDATED_QUARANTINE,
        monitoring.quarantine_rejections_sql,
    ),
    QUALITY_EXPECTATIONS: (SNAPSHOT_TABLE, monitoring.quality_expectations_sql),
}


def catalog_name(environment: str, name: str) -> str:
    """Return the schema-qualified name of a lakehouse table or view in an environment."""
    return f"{environment}_{name.partition('.')[0]}.{object_name(name)}"


def publish(lake: Lakehouse, environment: str) -> list[str]:
    """Create or update the environment's schemas, tables and views; return table and view names.

    The environment is recorded in the lakehouse, and jobs republish it when they finish.
    """
    if not re.fullmatch(r"[a-z][a-z0-9_]*", environment):
        raise ValueError(
            f"{environment!r} is not a lower-case name of letters, digits and _"
        )
    spark = lake.spark
    environment_dir = lake.root / "environments" / environment
    for layer in PUBLISHED_LAYERS:
        schema_dir = environment_dir / layer
        schema_dir.make_folder()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {environment}_{layer} LOCATION {schema_dir.address!r}"
        )

    tables = lake.tables(PUBLISHED_LAYERS)
    names = [name for name in tables if re.fullmatch(r"\w+\.\w+", name, re.ASCII)]
    for name in names:
        empty_location = (environment_dir / name.partition(".")[0]).address
        _register_table(
            spark, catalog_name(environment, name), tables[name], empty_location
        )
    for view, (source_table, build_sql) in _VIEWS.items():
        if source_table in tables:
            names.append(f"observability.{view}")
            view_sql = build_sql(catalog_name(environment, source_table))
            spark.sql(
                f"CREATE OR REPLACE VIEW {catalog_name(environment, names[-1])} AS {view_sql}"
            )
    return [catalog_name(environment, name) for name in names]


def refresh_published_catalogs(lake: Lakehouse) -> None:
    """Republish every previously published environment of the lakehouse."""
    for environment in (lake.root / "environments").children():
        publish(lake, environment)


def _register_table(
    spark: SparkSession, name: str, table: Table, empty_location: str
) -> None:
    """Set the table location to the current directories atomically, so reads stay consistent."""
    escaped_root = re.sub(r"([\[\]{}*?])", r"\\\1", table.location.address)
    data_dirs = table.folders()
    location = (
        f"{escaped_root}/{{{','.join(data_dirs)}}}" if data_dirs else empty_location
    )
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location!r}")
    else:
        spark.catalog.createTable(
            name, location, "parquet", table.schema, recursiveFileLookup="true"
        )
