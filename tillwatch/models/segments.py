"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, expr, lit

from tillwatch.concurrency import run_concurrently
from tillwatch.storage.scratch import materialize
from tillwatch.vocabulary import CHANNELS, REJECTED, REVERSAL

SHARES = {
    **{f"{channel}_share": f"channel = '{channel}'" for channel in CHANNELS},
    "reversal_share": f"transaction_type = '{REVERSAL}'",
    "rejected_share": f"status = '{REJECTED}'",
}


def cluster_users_by_behaviour(
    transactions: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each user's channel, reversal and rejection shares, and a 0-based ``cluster_id``.

    Users with identical shares are clustered as one weighted point. k-means can converge to a poor
    local optimum, so it is run with several seeds and the model with the lowest cost is kept.
    """
    share_exprs = [
        f"count_if({condition}) / count(*) AS {name}"
        for name, condition in SHARES.items()
    ]
    users = materialize(transactions.groupBy("user_id").agg(*map(expr, share_exprs)))
    points = materialize(users.groupBy(*SHARES).count())
    sample_points = sorted(points.drop("count").take(num_clusters + 1))
    if len(sample_points) <= num_clusters:
        position = array_position(
            lit([list(point) for point in sample_points]), array(*SHARES)
        )
        return users.withColumn("cluster_id", position.cast("int") - 1)

    feature_vector = array_to_vector(array(*SHARES))
    points = points.withColumn("features", feature_vector)
    # Use one initialization step per cluster, as the fit fails if too few centres are found.
    options = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "maxIter": 100,
        "weightCol": "count",
    }
    estimators = [
        KMeans(seed=seed, predictionCol="cluster_id", **options)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        users.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )
