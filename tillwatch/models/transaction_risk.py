"""Predict the probability that a transaction is reversed or rejected from historical data.

Both models are logistic regressions over transaction fields, merchant and user attributes, and
target encodings of the merchant's and user's outcome rates in the training period.
No data dated after that period is used for training, so scores can be backtested.
The silver tables are read several times, so pass DataFrames read directly from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, lit, log

from tillwatch import vocabulary as words
from tillwatch.concurrency import run_concurrently
from tillwatch.feeds import MERCHANTS, USERS, Feed
from tillwatch.operators.joins import broadcast_if_fits, salt
from tillwatch.plans.silver import with_attributes
from tillwatch.storage.scratch import materialize

# Training rows use out-of-fold target encodings to prevent label leakage.
_FOLDS = 3
# Target encodings are smoothed towards the base rate, weighted as this many transactions.
_PRIOR_TRANSACTIONS = 50

_CATEGORICAL = {
    "channel": words.CHANNELS,
    "transaction_type": words.TRANSACTION_TYPES,
    "currency": words.CURRENCIES,
    "category": words.MERCHANT_CATEGORIES,
    "risk_level": words.RISK_LEVELS,
    "segment": words.USER_SEGMENTS,
}
# `size` is the z-score of the log amount within its currency. Unusually small amounts get
# separate features because they are typical of stolen-card testing.
_FEATURES = (
    *[
        f"{column} = '{code}'"
        for column, codes in _CATEGORICAL.items()
        for code in codes
    ],
    "merchant_country <> country",
    "size",
    "greatest(-1 - size, 0)",
    "if(channel = 'web', greatest(-1 - size, 0), 0)",
    "merchants_record",
    "users_record",
)


def _compute_target_encodings(
    examples: DataFrame, feed: Feed, base_rate: float
) -> DataFrame:
    """Compute the log ratio of each merchant's or user's smoothed rate to the base rate.

    ``record_<n>`` excludes fold n. The last fold has no examples, so its column uses all the data.
    """

    def encode_out_of_fold(fold: int) -> Column:
        fold_filter = f"FILTER (WHERE fold <> {fold})"
        observed = (
            expr(f"count_if(label) {fold_filter}") + _PRIOR_TRANSACTIONS * base_rate
        )
        expected = (expr(f"count(*) {fold_filter}") + _PRIOR_TRANSACTIONS) * base_rate
        return log(observed / expected).alias(f"record_{fold}")

    return materialize(
        examples.groupBy(feed.key).agg(*map(encode_out_of_fold, range(_FOLDS + 1)))
    )


@dataclass(frozen=True)
class _FeatureEncoder:
    """Builds feature vectors using the training period's amount scales and target encodings."""

    merchants: DataFrame
    users: DataFrame
    amount_scales: DataFrame
    track_records: dict[Feed, DataFrame]

    def added_to(self, df: DataFrame) -> DataFrame:
        df = with_attributes(
            df, self.merchants, MERCHANTS, "category", "risk_level", "country"
        )
        df = df.withColumnRenamed("country", "merchant_country")
        df = with_attributes(df, self.users, USERS, "segment", "country")
        scales = broadcast_if_fits(self.amount_scales, len(words.CURRENCIES))
        df = df.join(scales, "currency", "left").withColumn(
            "size",
            expr("(ln(amount) - usual_log_amount) / greatest(log_amount_spread, 0.1)"),
        )
        for feed, encodings in self.track_records.items():
            fold_cols = encodings.columns[1:]
            df = (
                df.join(
                    broadcast_if_fits(encodings, feed.possible_ids), feed.key, "left"
                )
                .withColumn(f"{feed.name}_record", get(array(*fold_cols), "fold"))
                .drop(*fold_cols)
            )
        features_sql = ", ".join(
            f"coalesce(double({feature}), 0)" for feature in _FEATURES
        )
        return df.withColumn(
            "features", array_to_vector(expr(f"array({features_sql})"))
        )


@dataclass(frozen=True)
class OutcomeModel:
    """A binary outcome model. Predicts the base rate if the training data lacks either class."""

    base_rate: float
    features: _FeatureEncoder | None = None
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, merchants: DataFrame, users: DataFrame
    ) -> OutcomeModel:
        """Fit the model on silver transactions with a boolean ``label``."""
        examples = materialize(
            examples.withColumn("fold", salt("transaction_id", _FOLDS))
        )
        total_count, positive_count = examples.selectExpr(
            "count(*)", "count_if(label)"
        ).first()
        base_rate = (positive_count + 1) / (total_count + 2)
        if positive_count in (0, total_count):
            return cls(base_rate)

        currency_stats = examples.groupBy("currency").agg(
            expr("avg(ln(amount)) AS usual_log_amount"),
            expr("stddev_pop(ln(amount)) AS log_amount_spread"),
        )
        scales, merchant_encodings, user_encodings = run_concurrently(
            examples.sparkSession,
            [
                lambda: materialize(currency_stats),
                lambda: _compute_target_encodings(examples, MERCHANTS, base_rate),
                lambda: _compute_target_encodings(examples, USERS, base_rate),
            ],
        )
        encoder = _FeatureEncoder(
            merchants,
            users,
            scales,
            {MERCHANTS: merchant_encodings, USERS: user_encodings},
        )
        training_df = encoder.added_to(examples).selectExpr(
            "features", "double(label) AS label"
        )
        regression = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(
            training_df
        )
        return cls(base_rate, encoder, regression)

    def score(self, transactions: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability to the transactions as ``output_col``."""
        if self.regression is None:
            return transactions.withColumn(output_col, lit(self.base_rate))
        features_df = self.features.added_to(
            transactions.withColumn("fold", lit(_FOLDS))
        )
        probability = vector_to_array(col("probability"))[1].alias(output_col)
        return self.regression.transform(features_df).select(
            *transactions.columns, probability
        )


def _label_approved_payments(
    transactions: DataFrame, observed_df: DataFrame, label_col: str
) -> DataFrame:
    """Return approved payments, labelled by whether a reversal in ``observed_df`` references them."""
    reversed_ids = (
        observed_df.filter(col("transaction_type") == words.REVERSAL)
        .selectExpr("reference_id AS transaction_id", f"true AS {label_col}")
        .distinct()
    )
    return (
        transactions.filter(
            f"transaction_type = '{words.PAYMENT}' AND status = '{words.APPROVED}'"
        )
        .join(reversed_ids, "transaction_id", "left")
        .fillna({label_col: False})
    )


def reversal_propensity(
    transactions: DataFrame, merchants: DataFrame, users: DataFrame, scoring_from: str
) -> DataFrame:
    """Score approved payments dated on or after ``scoring_from``, including the actual outcome."""
    in_training_period = col("transaction_date") < scoring_from
    training_df = transactions.filter(in_training_period)
    model = OutcomeModel.fit(
        _label_approved_payments(training_df, training_df, "label"), merchants, users
    )
    scoring_df = _label_approved_payments(
        transactions.filter(~in_training_period), transactions, "was_reversed"
    )
    scored_df = model.score(scoring_df, "reversal_probability")
    return scored_df.select("transaction_id", "was_reversed", "reversal_probability")


def rejection_risk(
    transactions: DataFrame, merchants: DataFrame, users: DataFrame, scoring_from: str
) -> DataFrame:
    """Score the transactions that are pending or dated on or after ``scoring_from``."""
    is_example = (col("transaction_date") < scoring_from) & (
        col("status") != words.PENDING
    )
    examples = transactions.filter(is_example).withColumn(
        "label", col("status") == words.REJECTED
    )
    model = OutcomeModel.fit(examples, merchants, users)
    scored_df = model.score(transactions.filter(~is_example), "rejection_probability")
    return scored_df.select("transaction_id", "status", "rejection_probability")
