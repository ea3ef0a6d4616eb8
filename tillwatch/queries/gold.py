"""Gold risk tables and the KPI change feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import FEEDS, MERCHANTS
from tillwatch.jobs import gold as job
from tillwatch.jobs import names
from tillwatch.operators.changes import diff_snapshots
from tillwatch.plans import currency, gold, measures
from tillwatch.plans.silver import with_attributes
from tillwatch.queries.inputs import landed_before, load_layers
from tillwatch.sources.tables import read_table
from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.silver import SilverTable

_GRAINS = {
    names.RISK_KPIS: gold.KPI_GRAIN,
    names.DAILY_REVERSAL_RATE: gold.DAILY_GRAIN,
    names.MERCHANT_ANOMALIES: gold.KPI_GRAIN,
    names.USER_CHANNEL_SUMMARY: gold.USER_GRAIN,
}
_CHANGE_OUTPUT_COLUMNS = """
    table_name change_type transaction_date merchant_id merchant_name user_id country category
    segment channel currency transaction_count reversal_count rejected_count total_amount avg_amount
    first_transaction_date last_transaction_date reversal_rate rejected_rate risk_score
    user_risk_score anomaly_reason
""".split()


def gold_risk_kpis(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily KPIs, risk score and risk level per merchant, channel and currency."""
    return job.write_gold_table(
        Lakehouse(spark, lake_dir), names.RISK_KPIS, load_layers(spark, data_dir).kpis()
    )


def gold_daily_reversal_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily reversal and rejection rates by country, category, channel and currency."""
    layers = load_layers(spark, data_dir)
    txn_measures = measures.as_measures(layers.transactions())
    enriched = with_attributes(
        txn_measures, layers.merchants(), MERCHANTS, "country", "category"
    )
    rates = gold.daily_reversal_rate(enriched)
    return job.write_gold_table(
        Lakehouse(spark, lake_dir), names.DAILY_REVERSAL_RATE, rates
    )


def gold_merchant_anomalies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the KPI rows flagged for reversals, risk score or large rejected amounts."""
    lake = Lakehouse(spark, lake_dir)
    kpis = gold_risk_kpis(spark, data_dir, lake.root.path)
    return job.write_gold_table(
        lake, names.MERCHANT_ANOMALIES, gold.merchant_anomalies(kpis)
    )


def gold_user_channel_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write activity metrics, risk score and risk level per user and channel."""
    layers = load_layers(spark, data_dir)
    summary = gold.user_channel_summary(layers.transactions(), layers.users())
    return job.write_gold_table(
        Lakehouse(spark, lake_dir), names.USER_CHANNEL_SUMMARY, summary
    )


def gold_kpi_change_feed(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Publish KPI inserts and updates (pre- and post-images) for data landed since the cutoff."""
    lake = Lakehouse(spark)
    layers = load_layers(spark, data_dir)
    # Silver is append-only, so filtering on landing time reproduces its state at the cutoff.
    # Grouping by the cutoff flag builds both snapshots from a single scan of the transactions.
    txn_measures = measures.as_measures(layers.transactions()).withColumn(
        "old", landed_before(cutoff)
    )
    totals = materialize(measures.roll_up(txn_measures, (*gold.KPI_GRAIN, "old")))
    merchants = layers.merchants()
    old_kpis = gold.score_kpis(
        totals.filter("old"), merchants.filter(landed_before(cutoff))
    )
    new_kpis = gold.score_kpis(measures.roll_up(totals, gold.KPI_GRAIN), merchants)
    for snapshot in (old_kpis, new_kpis):
        job.write_gold_table(lake, names.RISK_KPIS, snapshot)
    return job.publish_kpi_changes(lake, since=0).drop("version")


def gold_incremental_catch_up(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Build gold as of the cutoff, refresh it from new silver rows only, and return the changes."""
    lake = Lakehouse(spark)
    layers = load_layers(spark, data_dir)
    snapshots = []
    for batch_id, batch_filter in enumerate(
        [landed_before(cutoff), ~landed_before(cutoff)]
    ):
        batches = {feed: layers.bronze(feed).filter(batch_filter) for feed in FEEDS}
        run_concurrently(
            spark,
            [partial(SilverTable(lake, f).absorb, batches[f], batch_id) for f in FEEDS],
        )
        job.refresh_gold(lake)
        snapshots.append({name: lake.snapshot(name).read() for name in _GRAINS})

    # KPI rows are never deleted, and an anomaly is only inserted, updated or deleted when its
    # KPI row is recomputed.
    recomputed_kpis = job.get_recomputed_rows(
        *(tables[names.RISK_KPIS] for tables in snapshots)
    )

    def diff_table(name: str) -> DataFrame:
        old_df, new_df = (
            tables[name].drop(gold.TIMESTAMP_COLUMN) for tables in snapshots
        )
        candidate_rows = recomputed_kpis if _GRAINS[name] == gold.KPI_GRAIN else None
        changes = diff_snapshots(old_df, new_df, _GRAINS[name], candidate_rows)
        return changes.withColumn("table_name", lit(names.object_name(name)))

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(diff_table, _GRAINS)).select(
        _CHANGE_OUTPUT_COLUMNS
    )


def gold_risk_kpis_in_usd(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the risk KPIs with amount thresholds evaluated in USD at the daily exchange rate."""
    kpis = materialize(load_layers(spark, data_dir).kpis())
    usd_kpis = currency.convert_kpis_to_usd(
        kpis, read_table(spark, data_dir, "exchange_rates")
    )
    return job.write_gold_table(
        Lakehouse(spark, lake_dir), job.RISK_KPIS_IN_USD, usd_kpis
    )
