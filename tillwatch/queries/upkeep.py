"""Lakehouse maintenance jobs, each demonstrated by replaying the raw data in a data directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.jobs import catalog, upkeep
from tillwatch.jobs.ingestion import ingest_raw_tables
from tillwatch.jobs.names import SERVED_OBJECTS, object_name
from tillwatch.jobs.observability import snapshot_event_log
from tillwatch.jobs.reports import checksum_column, name_and_layer_columns
from tillwatch.jobs.semantic import SemanticLayer, Silver
from tillwatch.operators.frames import compute_table_stats, union_with_label
from tillwatch.plans import retention, star
from tillwatch.plans.access import PERSONAL_COLUMNS
from tillwatch.queries.inputs import Replay, load_layers
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.quarantine import CONSOLIDATED_QUARANTINE

_USER_TABLES = (
    "bronze.users",
    "silver.users",
    "silver.quarantine_users",
    CONSOLIDATED_QUARANTINE,
    "gold.dim_user",
)


def _count_published_rows(spark: SparkSession, environment: str) -> DataFrame:
    """Return row counts and amount totals of published objects, read via SQL in a new session."""
    reader_session = spark.newSession()
    published_dfs = {
        name: reader_session.sql(
            f"SELECT * FROM {catalog.catalog_name(environment, name)}"
        )
        for name in SERVED_OBJECTS
    }
    sum_columns = {
        name: "total_amount"
        for name, df in published_dfs.items()
        if "total_amount" in df.columns
    }
    stats_df = compute_table_stats(
        published_dfs, sum_columns | {"silver.transactions": "amount"}
    )
    return spark.createDataFrame(stats_df.toArrow())


def catalog_publish_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-01",
    environment: str | None = None,
) -> DataFrame:
    """Publish all tables and views, and query them in a new session before and after a refresh."""
    replay = Replay(spark, data_dir)
    lake = replay.lake
    environment = environment or f"replay_{uuid.uuid4().hex}"
    ingest_raw_tables(replay.deliver(cutoff), lake)
    SemanticLayer(lake).build(Silver.stored_in(lake))
    snapshot_event_log(lake, load_layers(spark, data_dir).events())
    catalog.publish(lake, environment)
    previous_counts_df = _count_published_rows(spark, environment).selectExpr(
        "name", "row_count AS previous_row_count"
    )

    ingest_raw_tables(replay.deliver(), lake)
    SemanticLayer(lake).refresh(Silver.stored_in(lake))
    name_col, layer_col = name_and_layer_columns("object_name")
    return previous_counts_df.join(
        _count_published_rows(spark, environment), "name"
    ).select(layer_col, name_col, "previous_row_count", "row_count", checksum_column())


def table_compaction_run(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2025-01-01", "2025-02-01", "2025-03-01"),
) -> DataFrame:
    """Compact the tables after several incremental loads, then run one more load."""
    replay = Replay(spark, data_dir)
    for cutoff in cutoffs:
        ingest_raw_tables(replay.deliver(cutoff), replay.lake)
    compaction_stats_df = upkeep.compact(replay.lake)
    final_counts_df = ingest_raw_tables(replay.deliver(), replay.lake)
    return compaction_stats_df.join(
        final_counts_df.selectExpr("table_name", "row_count AS final_row_count"),
        "table_name",
    )


def personal_data_retention_run(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Erase dormant users' PII from every table that holds it and return the stored records."""
    lake = Lakehouse(spark)
    ingest_raw_tables(data_dir, lake)
    silver = Silver.stored_in(lake)
    SemanticLayer(lake).store(
        "dim_user", star.dim_user(silver.users, silver.transactions)
    )
    upkeep.erase_dormant_users(lake, cutoff)

    def select_user_pii(df: DataFrame) -> DataFrame:
        pii_columns = [retention.user_field(df, name) for name in PERSONAL_COLUMNS]
        user_id = retention.user_key(df).alias("user_id")
        return df.select(user_id, *pii_columns).filter("user_id IS NOT NULL")

    tables = lake.tables()
    user_records_df = union_with_label(
        {
            object_name(name): select_user_pii(tables[name].read())
            for name in _USER_TABLES
        },
        "table_name",
    )
    dormant_users_df = materialize(upkeep.find_dormant_users(lake, cutoff))
    return upkeep.add_erasure_flag(
        user_records_df, col("user_id"), dormant_users_df
    ).selectExpr(
        "table_name", "nullif(user_id, '') AS user_id", "is_erased", *PERSONAL_COLUMNS
    )
