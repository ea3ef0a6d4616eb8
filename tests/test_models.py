"""Validate the models against brute-force results, held-out labels and injected anomalies."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import assert_rows_equal, run_reference_sql, collect_rows
from tests.support.records import merchant, make_reversal, create_silver_df, transaction
from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS
from tillwatch.models.merchant_baselines import (
    rank_unflagged_anomalies,
    score_daily_anomalies,
)
from tillwatch.models.segments import SHARES, cluster_users_by_behaviour
from tillwatch.models.transaction_risk import rejection_risk, reversal_propensity
from tillwatch.plans.gold import KPI_GRAIN, risk_kpis
from tillwatch.queries import models
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.scratch import materialize

SCORING_START_DATE = date(2025, 2, 15)


def _expected_silver(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql("silver_transactions", data_dir)).set_index(
        "transaction_id"
    )


def _to_indexed_pandas(index_column: str, df) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_rows(df))
        .set_index(index_column, verify_integrity=True)
        .sort_index()
    )


def _assert_predictive(labels: pd.Series, probabilities: pd.Series) -> None:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert roc_auc >= 0.65
    assert 0.7 < probabilities.mean() / labels.mean() < 1.4


def test_risk_propagation_matches_matrix_iteration(spark, data_dir):
    silver = _expected_silver(data_dir)
    weights = pd.crosstab(silver.user_id, silver.merchant_id)
    merchants = run_reference_sql("silver_merchants", data_dir)
    high_risk_ids = [
        row["merchant_id"] for row in merchants if row["risk_level"] == "alto"
    ]
    is_high_risk = weights.columns.isin(high_risk_ids)
    adjacency = weights.to_numpy()
    merchant_scores = is_high_risk.astype(float)
    for _ in range(10):
        user_scores = adjacency @ merchant_scores / adjacency.sum(axis=1)
        merchant_scores = (
            is_high_risk / 2 + user_scores @ adjacency / adjacency.sum(axis=0) / 2
        )

    result = _to_indexed_pandas(
        "merchant_id", models.merchant_risk_propagation(spark, data_dir)
    )
    assert list(result.index) == list(weights.columns)
    assert list(result.is_declared_high) == list(is_high_risk)
    np.testing.assert_allclose(result.propagated_risk, merchant_scores, atol=1e-12)


def test_reversal_model_scores_all_recent_approved_payments(spark, odd_dir):
    silver = _expected_silver(odd_dir)
    payments = silver.query("transaction_type == 'pago' and status == 'aprobado'")
    reversed_ids = silver.query("transaction_type == 'reversa'").reference_id
    result = _to_indexed_pandas(
        "transaction_id", models.reversal_propensity_model(spark, odd_dir)
    )
    assert set(result.index) == set(
        payments.index[payments.transaction_date >= SCORING_START_DATE]
    )
    assert list(result.was_reversed) == list(result.index.isin(reversed_ids))
    assert result.reversal_probability.between(0, 1).all()


def test_rejection_model_scores_all_pending_or_recent_transactions(spark, odd_dir):
    silver = _expected_silver(odd_dir)
    expected = silver[
        (silver.status == "pendiente") | (silver.transaction_date >= SCORING_START_DATE)
    ]
    result = _to_indexed_pandas(
        "transaction_id", models.pending_rejection_model(spark, odd_dir)
    )
    assert result.status.to_dict() == expected.status.to_dict()
    assert result.rejection_probability.between(0, 1).all()


def test_reversal_probabilities_predict_held_out_reversals(spark, sample_dir):
    result = _to_indexed_pandas(
        "transaction_id", models.reversal_propensity_model(spark, sample_dir)
    )
    _assert_predictive(result.was_reversed, result.reversal_probability)


def test_rejection_probabilities_predict_held_out_decisions(spark, sample_dir):
    result = _to_indexed_pandas(
        "transaction_id", models.pending_rejection_model(spark, sample_dir)
    )
    labelled = result[result.status != "pendiente"]
    _assert_predictive(labelled.status == "rechazado", labelled.rejection_probability)


def test_future_outcomes_do_not_leak_into_scores(spark, sample_dir):
    inputs = load_layers(spark, sample_dir)
    original_df = inputs.transactions()
    is_recent = col("transaction_date") >= SCORING_START_DATE
    no_reversals_df = original_df.where(
        ~is_recent | (col("transaction_type") != "reversa")
    )
    all_rejected_df = original_df.withColumn(
        "status", when(is_recent, "rechazado").otherwise(original_df.status)
    )

    for model, altered_df in [
        (reversal_propensity, no_reversals_df),
        (rejection_risk, all_rejected_df),
    ]:
        original_scores, altered_scores = (
            _to_indexed_pandas(
                "transaction_id",
                model(df, inputs.merchants(), inputs.users(), "2025-02-15"),
            )
            for df in (original_df, altered_df)
        )
        assert not original_scores.iloc[:, 0].equals(altered_scores.iloc[:, 0])
        np.testing.assert_allclose(
            original_scores.iloc[:, 1], altered_scores.iloc[:, 1], atol=1e-9
        )


@pytest.mark.parametrize("model", [reversal_propensity, rejection_risk])
@pytest.mark.parametrize("history", [[], [transaction(2), transaction(3)]])
def test_empty_or_single_class_training_set_falls_back_to_base_rate(
    spark, model, history
):
    df = create_silver_df(
        spark, TRANSACTIONS, [transaction(1, transaction_date="20250301"), *history]
    )
    empty_dimensions = [
        create_silver_df(spark, feed, []) for feed in (MERCHANTS, USERS)
    ]
    (prediction,) = model(df, *empty_dimensions, "2025-02-15").collect()
    assert prediction[2] == 1 / (len(history) + 2)


def test_clusters_are_compact_and_converged(spark, sample_dir):
    silver = _expected_silver(sample_dir)
    categoricals = silver[["channel", "transaction_type", "status"]]
    one_hot = pd.get_dummies(categoricals, prefix="", prefix_sep="")
    shares = (
        one_hot[["web", "app", "pos", "reversa", "rechazado"]]
        .groupby(silver.user_id)
        .mean()
    )

    result = _to_indexed_pandas(
        "user_id", models.user_behaviour_clusters(spark, sample_dir)
    )
    features = result[list(SHARES)].to_numpy()
    np.testing.assert_allclose(features, shares, atol=1e-15)

    centroids = result.groupby("cluster_id").mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), result.cluster_id]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("channels", [[], ["web"], ["web", "pos", "web"]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, channels):
    records = [
        transaction(i, user_id=f"USR-{i:06d}", channel=channel)
        for i, channel in enumerate(channels)
    ]
    result = cluster_users_by_behaviour(
        create_silver_df(spark, TRANSACTIONS, records)
    ).collect()
    assert len(result) == len(channels)
    assert len({(row.web_share, row.cluster_id) for row in result}) == len(
        set(channels)
    )
    assert len({row.cluster_id for row in result}) == len(set(channels))


def test_learned_baselines_detect_injected_anomalies_below_fixed_thresholds(spark):
    rng = random.Random(1)
    id_counter = count()
    records = []

    def add_day(merchant_no, day, size=40, amount=20, reversals=0, rejections=1):
        key_fields = {
            "merchant_id": f"MCH-{merchant_no:05d}",
            "transaction_date": str(date(2025, 1, 1) + timedelta(day)),
        }
        for i in range(size + rng.randrange(5)):
            record = (
                make_reversal(next(id_counter), of=0)
                if i < reversals
                else transaction(next(id_counter))
            )
            status = "rechazado" if i < rejections else "aprobado"
            records.append(
                record | key_fields | {"amount": str(amount + i % 9), "status": status}
            )

    injected = {
        (1, 5): ("volume", {"size": 400}),
        (2, 5): ("amount", {"amount": 400}),
        (3, 7): ("reversals", {"reversals": 10}),
        (4, 9): ("rejections", {"rejections": 20}),
    }
    for day in range(20):
        for merchant_no in range(1, 5):
            add_day(merchant_no, day, **injected.get((merchant_no, day), ("", {}))[1])
        # High volume and amounts every day, plus one reversal spike a fixed threshold already flags.
        add_day(5, day, size=400, amount=400, reversals=200 * (day == 3), rejections=10)

    merchants_df = create_silver_df(spark, MERCHANTS, map(merchant, (1, 2, 3, 5)))
    anomalies = rank_unflagged_anomalies(
        risk_kpis(create_silver_df(spark, TRANSACTIONS, records), merchants_df)
    ).collect()
    detected = {
        (int(row.merchant_id[4:]), row.transaction_date.day - 1): row
        for row in anomalies
    }
    assert {key: row.main_signal for key, row in detected.items()} == {
        key: signal for key, (signal, _) in injected.items()
    }
    same_day = sorted(
        [detected[1, 5], detected[2, 5]], key=lambda row: -row.anomaly_score
    )
    assert [row.daily_rank for row in same_day] == [1, 2]


def test_anomaly_scores_have_no_lookahead_bias(spark, sample_dir):
    kpis_df = materialize(load_layers(spark, sample_dir).kpis())
    before_cutoff = "transaction_date < '2025-01-01'"
    cutoff_scores_df, full_scores_df = (
        score_daily_anomalies(df)
        .where(before_cutoff)
        .select(*KPI_GRAIN, "anomaly_score", "main_signal")
        for df in (kpis_df.where(before_cutoff), kpis_df)
    )
    assert_rows_equal(cutoff_scores_df, full_scores_df)
    assert not rank_unflagged_anomalies(kpis_df.where(before_cutoff)).isEmpty()


def test_learned_anomalies_are_rare_and_not_already_flagged(
    spark, data_dir, sample_dir
):
    def get_keys(rows):
        return {tuple(row[column] for column in KPI_GRAIN) for row in rows}

    anomalies = collect_rows(models.learned_merchant_anomalies(spark, data_dir))
    all_keys = get_keys(run_reference_sql("gold_risk_kpis", data_dir))
    assert anomalies or data_dir != sample_dir
    assert get_keys(anomalies) <= all_keys - get_keys(
        run_reference_sql("gold_merchant_anomalies", data_dir)
    )
    assert len(anomalies) < 0.05 * len(all_keys)
    assert all(np.isfinite(row["anomaly_score"]) for row in anomalies)
