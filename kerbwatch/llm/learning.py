"""Size-limited training data sampling and the Adam optimiser shared by the small models."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.frames import sanitize_text
from kerbwatch.scale.scratch import stage


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` (``doc_id``, ``label``) rows deterministically by id hash.

    Labels other than 0 and 1 are ignored. Conflicting labels resolve to 1.
    """
    return (
        labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated labelled texts, up to ``max_rows`` and ``max_bytes`` in total.

    The result is a single partition in a deterministic order.
    """
    examples = stage(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sample_labels(labels, max_rows)), "doc_id")
        .select("text", "label", F.xxhash64("text", "label").alias("turn"))
        .filter(F.octet_length("text") <= max_bytes)
    )
    sizes = examples.select("turn", F.octet_length("text")).distinct().orderBy("turn")
    sort_keys, n_bytes = np.array(sizes.take(max_rows), np.int64).reshape(-1, 2).T
    cutoff_key = sort_keys[np.cumsum(n_bytes) <= max_bytes].max(initial=-(2**63))
    sample = examples.filter(F.col("turn") <= int(cutoff_key)).distinct()
    return sample.repartition(1).sortWithinPartitions("turn")


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``weights`` in place."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float):
        self.rate = rate
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            weight, (first_moment, second_moment) = (
                self._weights[name],
                self._moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
