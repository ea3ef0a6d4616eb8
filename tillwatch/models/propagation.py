"""Propagate risk scores between merchants through their shared users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwatch.feeds import MERCHANTS, USERS
from tillwatch.operators.frames import cached
from tillwatch.operators.joins import broadcast_if_fits
from tillwatch.plans.silver import with_attributes
from tillwatch.storage.scratch import materialize
from tillwatch.vocabulary import HIGH

_STEPS_PER_CHECKPOINT = 5


def propagate_risk(
    transactions: DataFrame,
    merchants: DataFrame,
    num_steps: int = 10,
    base_weight: float = 0.5,
) -> DataFrame:
    """Score each active merchant from 0 to 1 by propagating risk from those declared high-risk.

    The base score is 1 for a declared high-risk merchant and 0 otherwise. In each step, users take
    the mean score of their merchants, and merchants then blend their base score with the mean
    score of their users. Means are weighted by the transaction count of each user-merchant edge.

    Edges are partitioned once by user, which spreads a hot merchant's edges over all tasks. The ID
    formats bound the size of the score tables, so they can be broadcast. Each step shuffles only
    partial sums.
    """
    weights = transactions.groupBy("user_id", "merchant_id").agg(
        count("*").alias("weight")
    )
    edges = materialize(
        with_attributes(weights, merchants, MERCHANTS, "risk_level").selectExpr(
            "user_id",
            "merchant_id",
            "weight",
            f"double(risk_level <=> '{HIGH}') AS base",
        )
    )
    mean_score = expr("sum(weight * score) / sum(weight)")
    blended_score = F.max("base") * base_weight + mean_score * (1 - base_weight)

    with cached(edges.repartition("user_id")) as edges_by_user:
        scores = edges_by_user.groupBy("merchant_id").agg(
            F.max("base").alias("base"), F.max("base").alias("score")
        )
        for step in range(1, num_steps + 1):
            merchant_scores = broadcast_if_fits(
                scores.drop("base"), MERCHANTS.possible_ids
            )
            user_scores = (
                edges_by_user.join(merchant_scores, "merchant_id")
                .groupBy("user_id")
                .agg(mean_score.alias("score"))
            )
            scores = (
                edges_by_user.join(
                    broadcast_if_fits(user_scores, USERS.possible_ids), "user_id"
                )
                .groupBy("merchant_id")
                .agg(F.max("base").alias("base"), blended_score.alias("score"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                scores = materialize(scores)
    return scores.selectExpr(
        "merchant_id", "base = 1 AS is_declared_high", "score AS propagated_risk"
    )
