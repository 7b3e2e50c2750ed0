"""Assign each vector to multiple overlapping clusters.

A cluster is a pair of centroids, one for the even and one for the odd dimensions (Babenko and
Lempitsky, "The inverted multi-index"). A few thousand centroids therefore define millions of
clusters, and the model sent to the workers stays small regardless of the number of vectors.
"""

import math

import numpy as np
import pyarrow as pa

from kerbwatch.llm.arrays import expand_runs, rows_to_list_array

_SAMPLES_PER_CENTROID = 8
_SCORES_PER_BATCH = 1 << 22
_TRIAL_PAIRS = 4096


def as_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncating or zero-padding each row to ``dim``.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow when squaring.
    """
    rows, columns = expand_runs(embeddings.value_lengths().to_numpy())
    matrix = np.zeros((len(embeddings), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = embeddings.flatten().to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


class Clusters:
    """Approximately ``n_clusters`` clusters, fitted on a sample with spherical k-means."""

    def __init__(self, sample: pa.Array, n_clusters: int):
        self.width = max(int(np.median(sample.value_lengths())), 2)
        vectors = l2_normalize_rows(as_matrix(sample, self.width))
        self.centre = vectors.mean(axis=0)
        n_centroids = min(
            math.ceil(n_clusters**0.5), max(len(sample) // _SAMPLES_PER_CENTROID, 1)
        )
        self.centroids = [
            _k_means(subvectors, n_centroids) for subvectors in self._halves(vectors)
        ]

    def __len__(self) -> int:
        return len(self.centroids[0]) ** 2

    def nearest(self, embeddings: pa.Array, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest clusters, or all ids if there are fewer."""
        n_centroids = len(self.centroids[0])
        assignments = []
        batch_size = _SCORES_PER_BATCH // max(n_centroids, k**2, self.width) + 1
        for start in range(0, len(embeddings), batch_size):
            vectors = l2_normalize_rows(
                as_matrix(embeddings[start : start + batch_size], self.width)
            )
            (even_ids, even_scores), (odd_ids, odd_scores) = (
                _top_k(subvectors @ centroids.T, k)
                for subvectors, centroids in zip(self._halves(vectors), self.centroids)
            )
            cluster_ids = (
                even_ids[:, :, None] * n_centroids + odd_ids[:, None]
            ).reshape(len(vectors), -1)
            scores = (even_scores[:, :, None] + odd_scores[:, None]).reshape(
                cluster_ids.shape
            )
            assignments.append(
                np.take_along_axis(cluster_ids, _top_k(scores, k)[0], axis=1)
            )
        return np.concatenate(assignments)

    def meeting_share(self, sample: pa.Array, cosine: float, k: int) -> float:
        """Estimate the fraction of pairs at similarity ``cosine`` that share a top-``k`` cluster.

        Each trial pair is a sampled vector and a copy of it rotated in a random direction.
        """
        rng = np.random.default_rng(0)
        trial_sample = sample.take(rng.integers(len(sample), size=_TRIAL_PAIRS))
        vectors = l2_normalize_rows(as_matrix(trial_sample, self.width))
        noise = rng.normal(size=vectors.shape)
        noise = l2_normalize_rows(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        rotated = cosine * vectors + math.sqrt(max(1 - cosine**2, 0)) * noise
        assignments = (
            self.nearest(rows_to_list_array(matrix), k) for matrix in (vectors, rotated)
        )
        cluster_ids = np.sort(np.hstack(list(assignments)), axis=1)
        return float((cluster_ids[:, 1:] == cluster_ids[:, :-1]).any(axis=1).mean())

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = vectors - self.centre
        return centred[:, ::2].copy(), centred[:, 1::2].copy()


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return columns, np.take_along_axis(scores, columns, axis=1)


def _k_means(points: np.ndarray, n_centroids: int, n_iterations: int = 8) -> np.ndarray:
    rng = np.random.default_rng(0)
    # Initialise with random directions: sampled points could all come from one group of duplicates.
    centroids = l2_normalize_rows(
        rng.normal(size=(n_centroids, points.shape[1])) * points.std(axis=0)
    )
    batches = np.array_split(points, len(points) * n_centroids // _SCORES_PER_BATCH + 1)
    for _ in range(n_iterations):
        sums = 1e-6 * centroids
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = l2_normalize_rows(sums)
    return centroids
