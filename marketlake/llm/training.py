"""Shared classifier training utilities: bounded stratified sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marketlake.operators.frames import union_all
from marketlake.workspace import materialize


def labelled_sample(
    documents: DataFrame, labels: DataFrame, num_classes: int, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of at most ``max_per_class`` rows per class, and the full class counts.

    ``labels`` has ``doc_id`` and ``label``; the sample also has ``text``. Labels that are null,
    outside ``range(num_classes)`` or have no matching document are ignored. Duplicate ids resolve
    to the maximum label and the minimum text. Rows are sampled by a hash of the id, so the result
    does not depend on partitioning.
    """
    valid_labels = labels.where(col("label").between(0, num_classes - 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    doc_labels = materialize(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    sampled_labels = union_all(
        doc_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in range(num_classes)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return sample, np.array(
        [class_counts.get(label, 0) for label in range(num_classes)]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps`` steps."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
