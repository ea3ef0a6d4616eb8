"""Risk model training and scoring on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import TRANSACTIONS
from tillwatch.models import merchant_baselines, propagation, segments, transaction_risk
from tillwatch.queries.inputs import load_layers


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from merchants declared high-risk to those that share their users."""
    layers = load_layers(spark, data_dir)
    return propagation.propagate_risk(layers.transactions(), layers.merchants())


def reversal_propensity_model(
    spark: SparkSession, data_dir: str, scoring_from: str = "2025-02-15"
) -> DataFrame:
    """Train a reversal propensity model on historical approved payments and score recent ones."""
    layers = load_layers(spark, data_dir)
    return transaction_risk.reversal_propensity(
        layers.reusable(TRANSACTIONS), layers.merchants(), layers.users(), scoring_from
    )


def pending_rejection_model(
    spark: SparkSession, data_dir: str, scoring_from: str = "2025-02-15"
) -> DataFrame:
    """Train a rejection model on historical outcomes and score pending and recent transactions."""
    layers = load_layers(spark, data_dir)
    return transaction_risk.rejection_risk(
        layers.reusable(TRANSACTIONS), layers.merchants(), layers.users(), scoring_from
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by channel mix, reversals and rejections."""
    return segments.cluster_users_by_behaviour(
        load_layers(spark, data_dir).transactions()
    )


def learned_merchant_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days that deviate from merchant and peer baselines but exceed no fixed threshold."""
    return merchant_baselines.rank_unflagged_anomalies(
        load_layers(spark, data_dir).kpis()
    )
