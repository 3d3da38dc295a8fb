"""Shared training utilities: fold assignment, bounded sampling of labelled documents, and gradient descent."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    xxhash64,
)

# Scores at or above this threshold are predicted as label 1.
DECISION_THRESHOLD = 0.3


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id as a string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled ids by hash and return their `doc_id`, `text` and `label`.

    Labels other than 0 and 1 are ignored, conflicting labels resolve to 1, and null texts become empty strings.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col(label_col).isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    sample = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return documents.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sample), "doc_id"
    )


def predict_labels(
    documents: DataFrame, score: Column, is_held_out: Column
) -> DataFrame:
    """Return each document's `score`, its `predicted` label, and whether it was `held_out` of training."""
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the arrays in `weights` in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for weight, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
