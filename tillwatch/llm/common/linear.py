"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The update rule is FTRL-Proximal (McMahan et al., 2013). In each epoch, every shard of the examples
is trained independently from the broadcast state, and Spark averages the resulting deltas
(iterative parameter mixing; McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.common.workers import blocks, ship_package

# Limits the broadcast and collect sizes: the training state takes 8 bytes per weight.
MAX_WEIGHTS = 2**25
_EXAMPLES_PER_SHARD = 1024


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format with one row per text, sorted by row and feature."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, n_rows: int, rows: np.ndarray, features: np.ndarray, bits: int
    ) -> SparseRows:
        """Build a count matrix with ``2**bits`` features from (row, feature) pairs."""
        index_dtype = np.uint32 if n_rows << bits < 2**32 else np.uint64
        flat_indices = rows.astype(index_dtype) << index_dtype(bits) | features.astype(
            index_dtype
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        flat_indices = flat_indices.astype(np.int64)
        return cls(
            n_rows,
            flat_indices >> bits,
            flat_indices & (2**bits - 1),
            counts.astype(np.float64),
        )

    def with_values(self, values: np.ndarray) -> SparseRows:
        return replace(self, values=values)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.n_rows).astype(np.float64)

    def normalised(self) -> SparseRows:
        """Scale each row to unit L2 norm."""
        return self.with_values(
            self.values / np.sqrt(self.row_sums(self.values**2))[self.rows]
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.row_sums(self.values * w[self.features]) for w in weights.T]
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(
            np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        ):
            yield self.features[start:end], self.values[start:end]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with a learning-rate schedule (``alpha``, ``beta``) and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def weights(self, grad_sum: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative penalised loss. L1 makes them sparse."""
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )

    def step(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
    ) -> None:
        """Update ``state`` (gradient and squared-gradient sums) in place for one example."""
        grad_sum, sq_grad_sum = state[:, features]
        weights = self.weights(grad_sum, sq_grad_sum)
        gradient = np.outer(values, softmax(values @ weights) - target)
        new_sq_grad_sum = sq_grad_sum + gradient**2
        sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
        state[:, features] = grad_sum + gradient - sigma * weights, new_sq_grad_sum

    def fit(
        self,
        examples_df: DataFrame,
        featurise: Callable[[pa.Array], SparseRows],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a (features, classes) weight matrix on ``text`` and ``target`` probabilities.

        A random ``draw`` column determines each row's shard and order, so the result does not
        depend on the input partitioning. Empty input yields all-zero weights.
        """
        if math.prod(shape) > MAX_WEIGHTS:
            raise ValueError(
                f"A model of {shape} weights exceeds the limit of {MAX_WEIGHTS}"
            )
        ship_package(examples_df.sparkSession)
        n_shards = math.ceil(examples_df.count() / _EXAMPLES_PER_SHARD)
        state = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs if n_shards else 0):
            state = self._epoch(examples_df, featurise, state, n_shards)
        return self.weights(*state)

    def _epoch(
        self,
        examples_df: DataFrame,
        featurise: Callable[[pa.Array], SparseRows],
        state: np.ndarray,
        n_shards: int,
    ) -> np.ndarray:
        broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            local_state = broadcast_state.value.copy()
            text_blocks = chain.from_iterable(map(blocks, shard["text"].chunks))
            feature_rows = chain.from_iterable(map(featurise, text_blocks))
            for (features, values), target in zip(
                feature_rows, shard["target"].to_numpy()
            ):
                self.step(local_state, features, values, target)
            grad_delta, sq_grad_delta = (local_state - broadcast_state.value).reshape(
                2, -1
            )
            indices = np.flatnonzero(grad_delta)
            return pa.table(
                {
                    "cell": indices,
                    "leader": grad_delta[indices],
                    "squares": sq_grad_delta[indices],
                }
            )

        deltas = (
            examples_df.selectExpr(
                "text", "target", "draw", f"pmod(draw, {n_shards}) AS shard"
            )
            .groupBy("shard")
            .applyInArrow(train_shard, "cell long, leader float, squares float")
            .groupBy("cell")
            .agg(F.sum("leader").alias("leader"), F.sum("squares").alias("squares"))
            .toArrow()
        )
        broadcast_state.destroy()
        new_state = state.reshape(2, -1).copy()
        delta_sums = np.stack(
            [deltas["leader"].to_numpy(), deltas["squares"].to_numpy()]
        )
        new_state[:, deltas["cell"].to_numpy()] += delta_sums / n_shards
        return new_state.reshape(state.shape)
