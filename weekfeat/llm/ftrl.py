"""Follow-the-regularised-leader training of sparse linear models (FTRL-Proximal; McMahan et al., 2013).

The update is sequential, so training is distributed by parameter mixing: the examples are hash-partitioned into
shards of bounded size, each shard resumes from the broadcast state, and Spark averages each feature over the shards
that updated it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.llm.execution import stored

# One update: distinct feature indices, and the gradient of the loss as a function of their weights.
Step = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
Steps = Callable[[pa.Table], Iterable[Step]]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with a per-feature learning rate of ``rate / (smoothing + sqrt(sum(gradient**2)))``.

    The ``l1`` penalty keeps the weights of weak features at zero. Each of the ``epochs`` is one Spark job, in which
    every shard of about ``shard_bytes`` of text is read ``passes`` times.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 3
    passes: int = 2
    shard_bytes: int = 2 << 20

    def fit(
        self, examples: DataFrame, make_steps: Steps, n_features: int
    ) -> np.ndarray:
        """Train on ``examples``, which must have a ``text`` column, and return the weights.

        ``make_steps`` converts a shard into updates. Sharding and example order are determined by the examples'
        hashes, so the result doesn't depend on partitioning. With no examples, all weights are 0.
        """
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = max(1, math.ceil(total_bytes / self.shard_bytes))
        sharded = examples.withColumn("turn", F.xxhash64(*examples.columns)).withColumn(
            "shard", F.pmod("turn", n_shards)
        )
        state = np.zeros((2, n_features), dtype=np.float32)
        for _ in range(self.epochs if total_bytes else 0):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            averaged = stored(
                self._mixed_state(sharded, make_steps, broadcast_state),
                "training-state",
            ).toArrow()
            broadcast_state.unpersist()
            state = state.copy()
            state[:, averaged["feature"].to_numpy()] = (
                averaged["pull"].to_numpy(),
                averaged["squares"].to_numpy(),
            )
        return self.weights(*state)

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        thresholded = np.maximum(np.abs(grad_sum) - self.l1, 0)
        return (
            -np.sign(grad_sum)
            * thresholded
            / ((self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2)
        )

    def update(self, state: np.ndarray, step: Step) -> None:
        """Apply one step in place to ``state``, whose rows are the adjusted gradient sums and squared gradient sums."""
        features, gradient_fn = step
        grad_sum, grad_sq_sum = state[:, features]
        weights = self.weights(grad_sum, grad_sq_sum)
        gradient = gradient_fn(weights)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[:, features] = (
            grad_sum
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate * weights,
            new_grad_sq_sum,
        )

    def _mixed_state(
        self, sharded: DataFrame, make_steps: Steps, broadcast_state: Broadcast
    ) -> DataFrame:
        """Train each shard for one epoch and return the averaged state, with at most one row per feature."""

        def train_shard(shard: pa.Table) -> pa.Table:
            state = broadcast_state.value.copy()
            for step in list(make_steps(shard.sort_by("turn"))) * self.passes:
                self.update(state, step)
            updated = np.flatnonzero((state != broadcast_state.value).any(axis=0))
            return pa.table(
                {
                    "feature": updated.astype(np.int32),
                    "pull": state[0, updated],
                    "squares": state[1, updated],
                }
            )

        shard_states = sharded.groupBy("shard").applyInArrow(
            train_shard, "feature int, pull float, squares float"
        )
        return shard_states.groupBy("feature").agg(
            *(F.avg(name).cast("float").alias(name) for name in ("pull", "squares"))
        )
