"""Group near-duplicate embeddings using range search over a robust-pruned proximity graph.

1. Deduplicate identical vectors into a single weighted node.
2. Assign each node to several nearby clusters; the overlap grows with the number of clusters.
   Split any cluster too large for one task into slices. Each pair of slices forms a shard, so
   every pair of cluster members shares at least one shard.
3. Build a graph per shard and merge each node's neighbour lists.
4. In each shard, search the merged graph for every member, starting from the medoid, and verify
   candidates in double precision. Tasks return counts and a spanning forest instead of all pairs.
5. Audit recall by brute force on a sample of the table, using a larger sample when links are rare.
   If recall is too low, either overall or for vectors with few links, retry the search with more
   overlap and a wider beam.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import proximity_graph
from kerbwatch.llm.arrays import (
    iter_group_batches,
    expand_runs,
    find_sorted_indices,
    rows_to_list_array,
)
from kerbwatch.llm.clusters import Clusters, as_matrix, l2_normalize_rows
from kerbwatch.llm.components import find_roots, assign_component_ids
from kerbwatch.llm.frames import repartition_and_sort, cache_per_worker
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage

_log = logging.getLogger(__name__)

_SHARD_KEYS = ["width", "cluster", "low_slice", "high_slice"]
# Tolerance for the single-precision candidate search. Matches are verified in double precision.
_ROUNDING_TOLERANCE = 1e-4
_MIN_OVERLAP = 6
# Fraction of the allowed recall loss allocated to pairs that share no cluster.
_CLUSTER_MISS_BUDGET = 0.2
_AUDIT_INTERVAL = 50
_AUDIT_QUERIES = 4096
_AUDIT_BLOCK_SIZE = 1024
_HAS_FEW_LINKS = "links <= 3"
_IS_VALID_EMBEDDING = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building, searching and auditing the graph index.

    Attributes:
        overlap: Number of clusters each vector is assigned to in the first search. By default,
            starts at six and grows until enough pairs at the threshold share a cluster.
        shard_rows: Mean cluster size. Clusters more than twice this size are split into slices.
        degree: Maximum number of neighbours per vector within a shard.
        alpha: Pruning factor. Higher values prune fewer edges.
        beam: Beam width, the number of top candidates a greedy search visits.
        sample_rows: Maximum number of vectors sampled to fit clusters. All vectors are indexed.
        audit_rows: Target number of audited vectors with one to three links. The audit sample
            grows until it reaches this target or covers the whole table.
        min_recall: Minimum mean recall per audited vector, required both overall and for the
            subset of vectors with one to three links.
    """

    overlap: int | None = None
    shard_rows: int = 768
    degree: int = 16
    alpha: float = 1.2
    beam: int = 4
    sample_rows: int = 32_768
    audit_rows: int = 1024
    min_recall: float = 0.95


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Group near-duplicates by linking vectors with cosine similarity of at least ``threshold``.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never
    linked. Neither are pairs with different dimensions. Duplicate rows count as separate vectors.
    A null id never identifies a component and is kept only if the component has no other id.

    Returns:
        One row per input row (``vec_id``, ``embedding``), with these columns:

        - ``vec_id``: The input id.
        - ``n_links``: The number of other vectors directly linked to this one.
        - ``component_id``: The smallest id in the connected component.
        - ``kept``: Whether ``vec_id`` equals ``component_id``.
        - ``audited_recall``: The lower of overall recall and recall for vectors with few links,
          identical in every row. Null only if an all-pairs comparison found no links between
          distinct vectors.
    """
    key_expr = f"if({_IS_VALID_EMBEDDING}, (xxhash64(embedding) AS a, xxhash64(1, embedding) AS b), NULL) AS key"
    keyed_df = embeddings.selectExpr("vec_id", "embedding", key_expr)
    is_audited = F.expr(f"try_cast(string(vec_id) AS long) % {_AUDIT_INTERVAL} <=> 0")
    nodes = stage(
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
            F.bool_or(is_audited).alias("always_audited"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    search_results, recall = _search_with_recall_audit(nodes, threshold, index)

    roots = find_roots(search_results.selectExpr("node AS a", "leader AS b")).toDF(
        "node", "component"
    )
    link_counts = search_results.groupBy("node").agg(
        F.sum("linked_rows").alias("linked_rows")
    )
    labelled_nodes = assign_component_ids(nodes.drop("embedding"), roots).join(
        link_counts, "node", "left"
    )
    return join_null_safe(
        keyed_df.drop("embedding"), labelled_nodes, ["key"], "left"
    ).selectExpr(
        "vec_id",
        "ifnull(linked_rows, 0) + ifnull(weight - 1, 0) AS n_links",
        "ifnull(component_id, vec_id) AS component_id",
        "vec_id <=> ifnull(component_id, vec_id) AS kept",
        f"double({'NULL' if recall is None else recall}) AS audited_recall",
    )


def _search_with_recall_audit(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float | None]:
    """Widen the search until it passes the audit or hits its limit; return results and recall."""
    sample = nodes.orderBy("key").limit(index.sample_rows).select("embedding").toArrow()
    vectors = sample["embedding"].combine_chunks() if len(sample) else pa.array([[1.0]])
    clusters, index = _fit_clusters(vectors, nodes.count(), threshold, index)
    ground_truth = _compute_ground_truth(nodes, threshold, index)
    while True:
        search_results = stage(
            _search(_build_graphs(nodes, clusters, index), threshold, index)
        )
        recall = _compute_recall(search_results, ground_truth)
        if recall is None or recall >= index.min_recall:
            return search_results, recall
        _log.warning("Recall is only %.3f with %s.", recall, index)
        if index.overlap >= len(clusters) and index.beam >= 2 * index.shard_rows:
            return search_results, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)


def _fit_clusters(
    sample: pa.Array, node_count: int, threshold: float, index: GraphIndexConfig
) -> tuple[Clusters, GraphIndexConfig]:
    """Fit clusters sized for ``node_count`` vectors; return them and the config with overlap set."""
    min_cluster_recall = 1 - _CLUSTER_MISS_BUDGET * max(1 - index.min_recall, 0)
    # Evaluate on a holdout set, since pairs near the training vectors share clusters more often.
    holdout_size = len(sample) // 8
    holdout_vectors = sample[: max(holdout_size, 1)]
    train_vectors = sample[holdout_size:]
    overlap = index.overlap or _MIN_OVERLAP
    while True:
        clusters = Clusters(train_vectors, node_count * overlap // index.shard_rows + 1)
        if (
            index.overlap
            or clusters.meeting_share(holdout_vectors, threshold, overlap)
            >= min_cluster_recall
        ):
            return clusters, replace(index, overlap=overlap)
        overlap = math.ceil(1.25 * overlap)


def _build_graphs(
    nodes: DataFrame, clusters: Clusters, index: GraphIndexConfig
) -> DataFrame:
    """Return one row per node and shard, with ``neighbours`` merged across the node's clusters."""
    get_clusters = cache_per_worker(nodes.sparkSession, lambda: clusters)

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        return rows_to_list_array(get_clusters().nearest(embeddings, index.overlap))

    def build_shard_graphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_group_batches(batches, *_SHARD_KEYS):
            vectors = l2_normalize_rows(
                as_matrix(shard["embedding"], shard["width"][0].as_py())
            )
            neighbours = proximity_graph.build(vectors, index.degree, index.alpha)
            adjacency_lists = rows_to_list_array(shard["node"].to_numpy()[neighbours])
            yield shard.select([*_SHARD_KEYS, "slice", "node"]).append_column(
                "neighbours", adjacency_lists
            )

    cluster_ids = F.arrow_udf(assign_clusters, "array<long>")("embedding").alias(
        "clusters"
    )
    assigned_nodes = stage(nodes.select("node", "weight", "embedding", cluster_ids))
    members = assigned_nodes.selectExpr(
        "node",
        "embedding",
        "bigint(size(embedding)) AS width",
        "explode(clusters) AS cluster",
    )
    slice_count_expr = f"if(count > {2 * index.shard_rows}, ceil(count / {index.shard_rows}), 1) AS slices"
    slice_counts = (
        members.groupBy("width", "cluster")
        .count()
        .selectExpr("width", "cluster", slice_count_expr)
    )
    shards = (
        join_null_safe(members, slice_counts, ["width", "cluster"])
        .selectExpr("*", "pmod(xxhash64(embedding), slices) AS slice")
        .selectExpr("*", "explode(sequence(0, slices - 1)) AS met")
        .selectExpr(
            "*", "least(slice, met) AS low_slice", "greatest(slice, met) AS high_slice"
        )
    )
    schema = ", ".join(f"{name} long" for name in [*_SHARD_KEYS, "slice", "node"])
    schema += ", neighbours array<long>"
    shard_graphs = stage(
        repartition_and_sort(shards, _SHARD_KEYS, "node").mapInArrow(
            build_shard_graphs, schema
        )
    )
    merged_neighbours = (
        shard_graphs.filter("low_slice = high_slice")
        .groupBy("node")
        .agg(F.flatten(F.collect_list("neighbours")).alias("elsewhere"))
    )
    neighbours = F.array_union("neighbours", "elsewhere")
    joined_df = shard_graphs.join(merged_neighbours, "node").join(
        assigned_nodes, "node"
    )
    return joined_df.withColumn("neighbours", neighbours).drop("elsewhere")


def _search(graphs: DataFrame, threshold: float, index: GraphIndexConfig) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, threshold, index)
            for shard in iter_group_batches(batches, *_SHARD_KEYS)
        )

    schema = "node long, leader long, linked_nodes long, linked_rows long"
    return repartition_and_sort(graphs, _SHARD_KEYS, "node").mapInArrow(
        search_partition, schema
    )


def _search_shard(
    shard: pa.RecordBatch, threshold: float, index: GraphIndexConfig
) -> pa.RecordBatch:
    """Return each linked node's local component root and link counts attributed to this shard."""
    node_ids = shard["node"].to_numpy()
    vectors = as_matrix(shard["embedding"], shard["width"][0].as_py())
    adjacency = np.zeros((len(node_ids), len(node_ids) + 1), bool)
    source_indices = expand_runs(shard["neighbours"].value_lengths().to_numpy())[0]
    adjacency[
        source_indices,
        find_sorted_indices(node_ids, shard["neighbours"].flatten().to_numpy()),
    ] = True
    candidates = proximity_graph.range_search(
        l2_normalize_rows(vectors),
        adjacency[:, :-1],
        threshold - _ROUNDING_TOLERANCE,
        index.beam,
    )

    active_indices = np.flatnonzero(candidates.any(axis=1))
    is_verified = (
        _cosine_similarities(vectors[active_indices], vectors[active_indices])
        >= threshold
    )
    links = np.triu(candidates[np.ix_(active_indices, active_indices)] & is_verified)
    links |= links.T
    members = shard.take(active_indices)
    canonical_links = links & _is_canonical_shard(members)
    return pa.record_batch(
        {
            "node": members["node"],
            "leader": members["node"].take(_find_component_roots(links)),
            "linked_nodes": canonical_links.sum(axis=1),
            "linked_rows": canonical_links @ members["weight"].to_numpy(),
        }
    )


def _is_canonical_shard(members: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs to count in this shard.

    A pair can appear in many shards. To avoid double counting, it is attributed to a single shard
    of its lowest-numbered shared cluster.
    """
    row_indices = expand_runs(members["clusters"].value_lengths().to_numpy())[0]
    cluster_ids = members["clusters"].flatten().to_numpy()
    is_earlier = cluster_ids < members["cluster"].to_numpy()[row_indices]
    earlier_clusters, column_indices = np.unique(
        cluster_ids[is_earlier], return_inverse=True
    )
    membership = np.zeros((len(members), len(earlier_clusters)), np.float32)
    membership[row_indices[is_earlier], column_indices] = 1
    slice_ids, low, high = (
        members[name].to_numpy() for name in ("slice", "low_slice", "high_slice")
    )
    return (membership @ membership.T == 0) & (
        slice_ids[:, None] == low + high - slice_ids
    )


def _find_component_roots(links: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.full(len(links), -1)
    for start in range(len(links)):
        frontier = np.flatnonzero(roots[start : start + 1] < 0) + start
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(links[frontier].any(axis=0) & (roots < 0))
    return roots


def _cosine_similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.sqrt(np.outer((rows**2).sum(axis=1), (columns**2).sum(axis=1)))
    )


def _compute_recall(search_results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of mean recall over all audited nodes and over those with few links."""
    found_counts = search_results.groupBy("node").agg(
        F.sum("linked_nodes").alias("found")
    )
    recall_per_node = ground_truth.join(found_counts, "node", "left").selectExpr(
        "links", "ifnull(found, 0) / links AS share"
    )
    recall_expr = f"least(avg(share), avg(share) FILTER (WHERE {_HAS_FEW_LINKS}))"
    return recall_per_node.selectExpr(recall_expr).first()[0]


def _compute_ground_truth(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Return the exact ``links`` count for each audited ``node`` with at least one link.

    The audit starts with vectors whose id is divisible by 50. More are sampled by hash until it
    has enough vectors with few links, which are the easiest to miss. The result is empty only if
    no node has any links.
    """
    sample_score = F.expr(
        f"if(always_audited, 0, (pmod(key.b, {1 << 40}) + 1) / {1 << 40})"
    )
    block_results = []
    prev_fraction = -1.0
    fraction = 0.0
    while True:
        new_nodes = nodes.filter(
            (sample_score > prev_fraction) & (sample_score <= fraction)
        ).select("node", "embedding")
        num_blocks = new_nodes.count() // _AUDIT_QUERIES + 1
        for block_id in range(num_blocks):
            queries = new_nodes.filter(
                f"pmod(xxhash64(node), {num_blocks}) = {block_id}"
            ).toArrow()
            block_results.append(
                stage(_links_by_brute_force(nodes, queries, threshold))
            )
        ground_truth = reduce(DataFrame.union, block_results)
        low_degree_count = ground_truth.filter(_HAS_FEW_LINKS).count()
        if low_degree_count >= index.audit_rows or fraction >= 1:
            return ground_truth
        growth_factor = 1.25 * index.audit_rows / max(low_degree_count, 1)
        prev_fraction = fraction
        fraction = growth_factor * max(fraction, 1 / _AUDIT_INTERVAL)


def _links_by_brute_force(
    nodes: DataFrame, audited: pa.Table, threshold: float
) -> DataFrame:
    """Count each audited node's links by comparing it with all nodes, omitting zero counts."""

    def prepare_queries() -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return {
            dim: (query_ids, queries, l2_normalize_rows(queries))
            for dim, (query_ids, queries) in _group_by_dimension(audited)
        }

    get_queries_by_dim = cache_per_worker(nodes.sparkSession, prepare_queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_SIZE):
                block = pa.table(batch.slice(start, _AUDIT_BLOCK_SIZE))
                for dim, (node_ids, vectors) in _group_by_dimension(block):
                    if dim in get_queries_by_dim():
                        query_ids, queries, unit_queries = get_queries_by_dim()[dim]
                        has_candidate = (
                            unit_queries @ l2_normalize_rows(vectors).T
                        ).max(axis=1) >= threshold - _ROUNDING_TOLERANCE
                        links = (
                            _cosine_similarities(queries[has_candidate], vectors)
                            >= threshold
                        )
                        links &= query_ids[has_candidate, None] != node_ids
                        yield pa.record_batch(
                            {
                                "node": query_ids[has_candidate],
                                "links": links.sum(axis=1),
                            }
                        )

    partial_counts = nodes.select("node", "embedding").mapInArrow(
        count_links, "node long, links long"
    )
    return (
        partial_counts.filter("links > 0")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _group_by_dimension(
    nodes: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    embeddings = nodes["embedding"].combine_chunks()
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        yield dim, (
            nodes["node"].to_numpy()[row_indices],
            as_matrix(embeddings.take(row_indices), dim),
        )
