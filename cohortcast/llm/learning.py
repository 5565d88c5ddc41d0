"""Shared training utilities for the text classifiers: bounded sampling of labelled documents, and the optimiser."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.lineage import materialize_pass


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled rows of ``docs``, totalling at most ``max_bytes`` of untruncated text.

    Sampling is deterministic: rows are ordered by a hash of ``doc_id``, which is returned as ``draw``. Labels other
    than 0 and 1 are ignored, as are ids with conflicting labels. Rows are deduplicated by id.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = (
        sampled_docs.groupBy("draw", "label")
        .agg(F.min("row").alias("row"))
        .select("row.*", "draw", "label")
    )
    examples, metrics = materialize_pass(
        deduplicated, n_bytes="coalesce(sum(octet_length(text)), 0)"
    )
    if metrics["n_bytes"] <= max_bytes:
        return examples
    eligible = examples.filter(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes
    )
    cumulative_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(
        Window.orderBy("draw")
    )
    within_budget = eligible.select("draw", cumulative_bytes.alias("filled")).filter(
        F.col("filled") <= max_bytes
    )
    return eligible.join(F.broadcast(within_budget), "draw", "left_semi")


def minibatches(
    n_examples: int, batch_size: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    for _ in range(n_steps if n_examples else 0):
        yield rng.choice(n_examples, min(batch_size, n_examples), replace=False)


class Adam:
    """Adam optimiser with in-place updates and a learning rate that decays linearly to zero over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.n_steps = n_steps
        self.n_done = 0
        self.moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]

    def step(self, *gradients: np.ndarray) -> None:
        step_size = self.rate * (1 - self.n_done / self.n_steps)
        self.n_done += 1
        step_size *= (1 - 0.99**self.n_done) ** 0.5 / (1 - 0.9**self.n_done)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
