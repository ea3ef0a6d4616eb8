"""Queries for the star schema: individual objects, maintenance jobs and the dashboard report."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.jobs.names import CORE_OBJECTS, FACT
from tillwatch.jobs.semantic import SemanticLayer, Silver
from tillwatch.operators.frames import union_all
from tillwatch.plans import star
from tillwatch.queries.inputs import landed_before, load_layers
from tillwatch.storage.lakehouse import Lakehouse


def _store_semantic_object(
    lake_dir: str | None, name: str, rows: DataFrame
) -> DataFrame:
    return SemanticLayer(Lakehouse(rows.sparkSession, lake_dir)).store(name, rows)


def dim_merchant(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the merchant dimension."""
    return _store_semantic_object(
        lake_dir,
        "dim_merchant",
        star.dim_merchant(load_layers(spark, data_dir).merchants()),
    )


def dim_user(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the user dimension, with each user's preferred channel."""
    layers = load_layers(spark, data_dir)
    return _store_semantic_object(
        lake_dir, "dim_user", star.dim_user(layers.users(), layers.transactions())
    )


def dim_channel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the channel dimension, covering the channels that have transactions."""
    return _store_semantic_object(
        lake_dir,
        "dim_channel",
        star.dim_channel(load_layers(spark, data_dir).transactions()),
    )


def dim_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the date dimension, covering the dates that have transactions."""
    return _store_semantic_object(
        lake_dir, "dim_date", star.dim_date(load_layers(spark, data_dir).transactions())
    )


def fact_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store counts, amounts and risk score per day, merchant, user, channel and currency."""
    fact_df = star.fact_transactions(load_layers(spark, data_dir).transactions())
    return _store_semantic_object(lake_dir, FACT, fact_df)


def mv_risk_by_merchant_channel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store all-time risk by merchant and channel, aggregated from the fact table."""
    layers = load_layers(spark, data_dir)
    fact_df = star.fact_transactions(layers.transactions())
    risk_df = star.aggregate_risk_by_merchant_channel(fact_df, layers.merchants())
    return _store_semantic_object(lake_dir, "mv_risk_by_merchant_channel", risk_df)


def mv_daily_reversal_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the fact table's daily reversal rate by country, channel and currency."""
    layers = load_layers(spark, data_dir)
    rates_df = star.compute_daily_reversal_rate(
        star.fact_measures(layers.transactions()), layers.merchants()
    )
    return _store_semantic_object(lake_dir, "mv_daily_reversal_rate", rates_df)


def star_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume and reversals by merchant country, user segment, channel and currency."""
    layers = load_layers(spark, data_dir)
    fact_df = star.fact_measures(layers.transactions())
    return star.build_monthly_report(fact_df, layers.merchants(), layers.users())


def _build_full_silver(spark: SparkSession, data_dir: str) -> Silver:
    layers = load_layers(spark, data_dir)
    tasks = [
        partial(layers.reusable, feed) for feed in (TRANSACTIONS, MERCHANTS, USERS)
    ]
    return Silver(*run_concurrently(spark, tasks))


def _build_layer_at_cutoff(cutoff: str, silver: Silver) -> tuple[SemanticLayer, Silver]:
    """Return the semantic layer as of the cutoff, and silver split into two batches at the cutoff.

    Silver is append-only, so filtering by landing time reproduces its earlier state.
    """
    batch_filters = {
        f"before {cutoff}": landed_before(cutoff),
        f"from {cutoff}": ~landed_before(cutoff),
    }

    def get_batch_transactions(batch_names: Iterable[str]) -> DataFrame:
        return union_all(
            silver.transactions.filter(batch_filters[name]) for name in batch_names
        )

    layer = SemanticLayer(Lakehouse(silver.transactions.sparkSession))
    tables = (silver.transactions, silver.merchants, silver.users)
    layer.create(
        Silver(
            *[df.filter(landed_before(cutoff)) for df in tables],
            list(batch_filters)[:1],
        )
    )
    return layer, Silver(*tables, list(batch_filters), get_batch_transactions)


def semantic_layer_create(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create or replace the seven star schema objects and return their row counts."""
    return SemanticLayer(Lakehouse(spark, lake_dir)).create(
        _build_full_silver(spark, data_dir)
    )


def semantic_layer_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Refresh a star schema built as of the cutoff and return row counts before and after."""
    layer, silver = _build_layer_at_cutoff(cutoff, _build_full_silver(spark, data_dir))
    previous_counts_df = layer.row_counts().withColumnRenamed(
        "row_count", "previous_row_count"
    )
    return previous_counts_df.join(layer.refresh(silver), "object_name").drop(
        "refresh_timestamp"
    )


def semantic_core_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-01",
    objects: Collection[str] = CORE_OBJECTS,
) -> DataFrame:
    """Refresh only the dimension and fact tables of a star schema built as of the cutoff."""
    layer, silver = _build_layer_at_cutoff(cutoff, _build_full_silver(spark, data_dir))
    return layer.refresh(silver, objects).selectExpr(
        "object_name", "row_count AS records"
    )


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Merge data landed on or after the cutoff into the fact table and return the changed rows."""
    transactions_df = load_layers(spark, data_dir).reusable(TRANSACTIONS)
    layer = SemanticLayer(Lakehouse(spark))
    is_before_cutoff = landed_before(cutoff)
    layer.store(
        FACT,
        star.fact_transactions(transactions_df.filter(is_before_cutoff)),
        [f"before {cutoff}"],
    )
    return layer.merge_into_fact(
        transactions_df.filter(~is_before_cutoff), [f"from {cutoff}"]
    )
