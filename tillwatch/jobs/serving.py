"""Serve stored tables as named views with group-based access control.

This protects data only from readers who cannot open the lakehouse's files by other means.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.jobs.names import SERVED_OBJECTS, SNAPSHOT_TABLE, object_name
from tillwatch.jobs.observability import publish_views
from tillwatch.plans import access
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE

# Served tables that `_apply_access_policies` row-filters or masks for PII.
_ROW_FILTERED_TABLES = ("silver.users",)
_PII_TABLES = (
    *_ROW_FILTERED_TABLES,
    "silver.quarantine_users",
    CONSOLIDATED_QUARANTINE,
    "gold.dim_user",
)

# Matches catalog tables, catalog views and Java reflection calls in an analyzed plan.
_VIEW_BYPASS_PATTERN = re.compile(r"spark_catalog|CallMethodViaReflection|TryReflect")


def _apply_access_policies(
    name: str, df: DataFrame, groups: Collection[str], row_filter: access.RowFilter
) -> DataFrame:
    """Apply masking and row filters, detecting PII by column name to cover new user tables too."""
    if set(access.PERSONAL_COLUMNS).intersection(df.columns):
        if name.startswith("silver."):
            return access.get_visible_users(df, groups, row_filter)
        return access.mask_personal_data(df, groups)
    if "raw_record" in df.columns and not access.can_view_personal_data(groups):
        return access.mask_quarantined_users(df, groups, mask_invalid=True)
    return df


def create_reader_session(
    lake: Lakehouse,
    groups: Collection[str],
    row_filter: access.RowFilter = access.COUNTRY_ROW_FILTER,
) -> SparkSession:
    """Create an isolated session with a point-in-time view of each table the groups can read.

    The table ``gold.dim_user`` is exposed as the view ``gold_dim_user``. Readers with access to
    the event log snapshot also get the monitoring views.
    """
    lake = Lakehouse(lake.spark.newSession(), lake.root.path)
    lake.spark.conf.set("spark.sql.runSQLOnFiles", False)
    tables = lake.tables(access.get_readable_layers(groups))
    for name, table in tables.items():
        view = _apply_access_policies(name, table.read(), groups, row_filter)
        view.createTempView(f"`{name.replace('.', '_', 1)}`")
    if SNAPSHOT_TABLE in tables and lake.appended(CONSOLIDATED_QUARANTINE).exists():
        publish_views(
            tables[SNAPSHOT_TABLE].read(), lake.appended(CONSOLIDATED_QUARANTINE).read()
        )
    return lake.spark


def run_reader_query(session: SparkSession, statement: str) -> DataFrame:
    """Run a query or ``SHOW VIEWS`` in a session from :func:`create_reader_session`.

    Other commands, file reads, catalog tables and Java calls bypass the views and are rejected.
    """
    if statement.upper().split() == ["SHOW", "VIEWS"]:
        return session.sql(statement).filter("isTemporary")
    try:
        # The SQL grammar only accepts a query as a view body, so commands fail to parse.
        session.sql(f"CREATE OR REPLACE TEMPORARY VIEW answer AS {statement}")
    except ParseException as error:
        raise PermissionError(f"Readers can only run queries: {error}") from error
    result_df = session.table("answer")
    session.catalog.dropTempView("answer")
    if _VIEW_BYPASS_PATTERN.search(result_df._jdf.queryExecution().analyzed().toJSON()):
        raise PermissionError("Readers can only query the views of their own session")
    return result_df


def table_access(memberships: DataFrame) -> DataFrame:
    """Return the permissions of each ``reader`` in ``memberships`` on each served object."""

    def build_permissions(name: str) -> Column:
        layer = name.partition(".")[0]
        allowed_groups = [
            group for group, layers in access.READABLE_LAYERS.items() if layer in layers
        ]
        can_query = arrays_overlap("groups", lit(allowed_groups))
        is_engineer = array_contains("groups", access.ENGINEERING)
        is_restricted = can_query & ~is_engineer
        return struct(
            lit(layer).alias("layer"),
            lit(object_name(name)).alias("table_name"),
            can_query.alias("can_query"),
            is_engineer.alias("can_modify"),
            (is_restricted & lit(name in _PII_TABLES)).alias("is_masked"),
            (is_restricted & lit(name in _ROW_FILTERED_TABLES)).alias(
                "is_row_filtered"
            ),
        )

    group = col("group_name")
    return (
        memberships.filter("reader IS NOT NULL")
        .groupBy("reader")
        .agg(
            collect_set(when(group.isin(*access.READABLE_LAYERS), group)).alias(
                "groups"
            )
        )
        .select("reader", inline(array(*map(build_permissions, SERVED_OBJECTS))))
    )
