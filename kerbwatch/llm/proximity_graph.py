"""Build and search a robust-pruned proximity graph over a size-limited shard of unit vectors.

The graph follows Subramanya et al., "DiskANN". It is stored as a matrix with one row of neighbour
indices per vector, padded with the vector's own index.
"""

import numpy as np

from kerbwatch.llm.arrays import expand_runs

_QUERIES_PER_BATCH = 256


def build(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours per vector by robust pruning of the rest of the shard.

    The nearest remaining candidate becomes a neighbour and prunes candidates that are closer to it
    than to the source vector. The first pass uses a factor of 1, which preserves long-range edges
    out of dense clusters. The second relaxes pruning by ``alpha`` to fill the remaining slots.
    """
    node_ids = np.arange(len(vectors))
    distances = np.maximum(2 - 2 * vectors @ vectors.T, np.float32(0))
    neighbours = np.repeat(node_ids[:, None], degree, axis=1)
    counts = np.zeros(len(node_ids), np.int64)
    for factor in (1, alpha**2):
        scaled_distances = distances * np.float32(factor)
        rows = node_ids[counts < degree]
        # Squared distances are at most 4, so a value of 8 or more marks a candidate as excluded.
        candidates = distances[rows]
        candidates[np.arange(len(rows))[:, None], np.c_[neighbours[rows], rows]] = 8
        while len(rows):
            nearest = candidates.argmin(axis=1)
            positions = np.arange(len(rows))
            is_active = (candidates[positions, nearest] < 8) & (counts[rows] < degree)
            candidates[positions, nearest] = 8
            if not is_active.all():
                rows = rows[is_active]
                nearest = nearest[is_active]
                candidates = candidates[is_active]
            neighbours[rows, counts[rows]] = nearest
            counts[rows] += 1
            candidates += (scaled_distances[nearest] < candidates).view(np.uint8) << 3
    return neighbours


def range_search(
    vectors: np.ndarray, adjacency: np.ndarray, min_similarity: float, beam_width: int
) -> np.ndarray:
    """Find each vector's approximate neighbours with cosine similarity >= ``min_similarity``.

    ``adjacency`` and the result are square boolean matrices. The greedy search for a vector starts
    from the medoid and from the vector's own neighbours. The results are then expanded
    breadth-first from every match, with no size limit, until no new matches are found.
    """
    node_ids = np.arange(len(vectors))
    sources, positions = expand_runs(adjacency.sum(axis=1))
    neighbours = np.repeat(node_ids[:, None], positions.max(initial=0) + 1, axis=1)
    neighbours[sources, positions] = np.nonzero(adjacency)[1]
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    matches = np.zeros_like(adjacency)
    for queries in np.array_split(node_ids, len(node_ids) // _QUERIES_PER_BATCH + 1):
        similarities = _greedy_search(vectors, neighbours, queries, medoid, beam_width)
        matches[queries] = similarities >= min_similarity
    matches |= matches.T
    matches[node_ids, node_ids] = False

    queries = np.flatnonzero(matches.any(axis=1))
    undirected = (adjacency | adjacency.T).astype(np.float32)
    frontier = matches[queries]
    frontier[np.arange(len(queries)), queries] = True
    seen = frontier.copy()
    while len(queries):
        reached = (frontier.astype(np.float32) @ undirected > 0) & ~seen
        frontier = reached & (vectors[queries] @ vectors.T >= min_similarity)
        matches[queries] |= frontier
        is_active = frontier.any(axis=1)
        queries = queries[is_active]
        frontier = frontier[is_active]
        seen = (seen | reached)[is_active]
    return matches | matches.T


def _greedy_search(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    queries: np.ndarray,
    medoid: int,
    beam_width: int,
) -> np.ndarray:
    """Return each query's cosine similarity to the vectors it discovers, and -2 for the rest.

    Each step visits the most similar discovered but unvisited vector. The search stops when that
    vector is no longer in the top ``beam_width``.
    """
    rows = np.arange(len(queries))
    similarities = np.full((len(queries), len(vectors)), -2, np.float32)
    similarities[:, medoid] = vectors[queries] @ vectors[medoid]
    similarities[rows, queries] = 1
    unvisited = similarities.copy()
    current = np.full(len(queries), medoid)
    visited = np.empty((len(queries), 0), np.float32)
    while len(rows):
        visited = np.c_[visited, similarities[rows, current]]
        unvisited[rows, current] = -2
        candidates = neighbours[current]
        cosines = (vectors.take(candidates, 0) @ vectors[queries[rows], :, None])[
            :, :, 0
        ]
        flat_idx = candidates + rows[:, None] * len(vectors)
        is_new = similarities.take(flat_idx) == -2
        similarities.flat[flat_idx[is_new]] = unvisited.flat[flat_idx[is_new]] = (
            cosines[is_new]
        )
        current = unvisited[rows].argmax(axis=1)
        best = unvisited[rows, current]
        is_active = (best > -2) & ((visited >= best[:, None]).sum(axis=1) < beam_width)
        rows = rows[is_active]
        current = current[is_active]
        visited = visited[is_active]
    return similarities
