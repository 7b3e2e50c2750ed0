"""Test graph-based near-duplicate vector search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.llm import embedding_dedup, proximity_graph
from kerbwatch.llm.arrays import rows_to_list_array
from kerbwatch.llm.clusters import l2_normalize_rows
from kerbwatch.llm.embedding_dedup import GraphIndexConfig, find_near_duplicates
from tests.llm.brute_force import label_connected_components
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def table(spark: SparkSession, vectors: list) -> DataFrame:
    return spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize_rows(rng.normal(size=(3000, 64)))
    rotated = rotate_vectors(originals[:1000], 0.901, rng), rotate_vectors(
        originals[1000:2000], 0.899, rng
    )
    vectors = np.vstack([originals, *rotated])

    rows = collect_sorted_by_id(find_near_duplicates(table(spark, vectors.tolist())))

    actual = np.array([row.n_links for row in rows])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert rows[0].audited_recall == pytest.approx(
        actual.sum() / expected.sum(), abs=0.03
    )


def test_sharded_cluster_chain_and_exact_duplicates_match_brute_force(any_spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize_rows(rng.normal(size=(200, 16)))
    dense_cluster = rotate_vectors(originals[[0] * 150], 0.96, rng)
    angles = np.arange(30)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                dense_cluster,
                chain,
                dense_cluster[[0] * 40],
                3 * originals[:9],
            ]
        )
    )
    embeddings_df = with_conflicting_columns(
        table(any_spark, vectors.tolist()), "key", "n_links", "node"
    )

    rows = collect_sorted_by_id(
        find_near_duplicates(
            embeddings_df, index=GraphIndexConfig(shard_rows=40, min_recall=1)
        )
    )

    adjacency = compute_exact_adjacency(vectors)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == label_connected_components(
        len(adjacency), np.argwhere(adjacency)
    )


def test_failed_recall_audit_widens_search(spark, caplog):
    rng = np.random.default_rng(3)
    originals = l2_normalize_rows(rng.normal(size=(300, 32)))
    embeddings_df = table(
        spark, np.vstack([originals, rotate_vectors(originals, 0.91, rng)]).tolist()
    )
    rows = find_near_duplicates(
        embeddings_df, index=GraphIndexConfig(overlap=1, shard_rows=40)
    ).collect()
    assert "Recall is only" in caplog.text
    assert sum(row.n_links for row in rows) >= 0.95 * 600


def test_audit_sample_expands_when_it_has_no_near_duplicates(spark):
    rng = np.random.default_rng(5)
    originals = l2_normalize_rows(rng.normal(size=(1501, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals[1:9], 0.901, rng)])
    index_config = GraphIndexConfig(overlap=1, shard_rows=100, audit_rows=20)

    rows = collect_sorted_by_id(
        find_near_duplicates(table(spark, vectors.tolist()), index=index_config)
    )

    assert rows[0].audited_recall == 1
    assert [row.n_links for row in rows] == compute_exact_adjacency(vectors).sum(
        axis=1
    ).tolist()


def test_high_recall_on_dense_clusters_does_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(6)
    originals = l2_normalize_rows(rng.normal(size=(80, 64)))
    dense_clusters = rotate_vectors(originals[20:].repeat(15, axis=0), 0.99999, rng)
    vectors = np.vstack(
        [originals[:20], rotate_vectors(originals[:20], 0.901, rng), dense_clusters]
    )
    index_config = GraphIndexConfig(overlap=1, shard_rows=100)

    rows = collect_sorted_by_id(
        find_near_duplicates(table(spark, vectors.tolist()), index=index_config)
    )

    assert sum(row.n_links for row in rows[:40]) >= 0.95 * 40


def test_audit_samples_every_fiftieth_id_in_batches(spark, monkeypatch):
    rng = np.random.default_rng(7)
    originals = l2_normalize_rows(rng.normal(size=(500, 32)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.95, rng)]).tolist()
    batches = []
    brute_force = embedding_dedup._links_by_brute_force

    def brute_force_spy(nodes, audited, threshold):
        batches.append(audited["embedding"].to_pylist())
        return brute_force(nodes, audited, threshold)

    monkeypatch.setattr(embedding_dedup, "_links_by_brute_force", brute_force_spy)
    monkeypatch.setattr(embedding_dedup, "_AUDIT_QUERIES", 8)
    find_near_duplicates(table(spark, vectors), index=GraphIndexConfig(audit_rows=5))

    assert len(batches) == 3 and sorted(sum(batches, [])) == sorted(vectors[::50])


def test_borderline_pairs_share_a_cluster_at_million_vector_scale():
    rng = np.random.default_rng(8)
    sample = rows_to_list_array(rng.normal(size=(4096, 64)))
    originals = l2_normalize_rows(rng.normal(size=(2000, 64)))

    clusters, index_config = embedding_dedup._fit_clusters(
        sample, 1_000_000, 0.9, GraphIndexConfig()
    )

    sides = originals, rotate_vectors(originals, 0.901, rng)
    left_clusters, right_clusters = (
        clusters.nearest(rows_to_list_array(side), index_config.overlap)
        for side in sides
    )
    assert (left_clusters[:, :, None] == right_clusters[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.98
    assert 1_000_000 * index_config.overlap / len(clusters) <= index_config.shard_rows


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [5.0],
        [-5.0],
    ]
    input_rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, [1.0, 2.0]),
        (None, [5.0]),
    ]

    rows = collect_sorted_by_id(
        find_near_duplicates(spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA))
    )

    assert [row[:4] for row in rows] == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 12, n == 12) for n in (12, 12, 13, 14)),
        *[
            (15, 0, 15, True),
            (16, 1, 16, True),
            (17, 0, 17, True),
            (None, 1, 16, False),
        ],
    ]


def test_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_pruning_keeps_nearest_neighbour_and_an_inter_cluster_edge():
    rng = np.random.default_rng(4)
    vectors = rotate_vectors(
        l2_normalize_rows(rng.normal(size=(2, 32))).repeat(100, axis=0), 0.99, rng
    )
    neighbours = proximity_graph.build(vectors, degree=16, alpha=1.2)
    assert (
        neighbours[:, 0] == (vectors @ vectors.T - 2 * np.eye(200)).argmax(axis=1)
    ).all()
    assert (neighbours[:100] >= 100).any()
