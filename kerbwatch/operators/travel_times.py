"""Shortest travel times over the graph of observed stop-to-stop hops."""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.crowding import find_skewed_groups
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit, repartition_if_small

_REACHED_STOPS_SCHEMA = pa.schema([("stop_id", pa.string()), ("minutes", pa.float64())])


def find_hubs(scored_arrivals: DataFrame, min_routes: int = 4) -> DataFrame:
    """Return the stops with observed arrivals from at least ``min_routes`` distinct routes."""
    return (
        scored_arrivals.filter("stop_id IS NOT NULL AND route_id != ''")
        .groupBy("stop_id")
        .agg(F.count_distinct("route_id").alias("routes"))
        .filter(F.col("routes") >= min_routes)
        .select("stop_id")
    )


def compute_hub_travel_times(hub_stops: DataFrame, hops: DataFrame) -> DataFrame:
    """Compute the minimum total ``median_run_minutes`` from any hub to each reachable stop.

    Edges are grouped into blocks by route. Each iteration runs Dijkstra's algorithm within every
    block that has an edge leaving a newly improved stop. The iteration count therefore scales with
    the transfers on the shortest paths rather than their stops. The loop runs until convergence.
    """
    sources = hub_stops.selectExpr(
        "stop_id", "true AS is_hub", "0D AS best", "true AS improved"
    )
    edges, best_times = run_concurrently(
        hops.sparkSession, lambda: _assign_blocks(hops), lambda: stage(sources)
    )
    while not (frontier := best_times.filter("improved")).isEmpty():
        block_sources = (
            edges.join(
                frontier.withColumnRenamed("stop_id", "from_stop_id"), "from_stop_id"
            )
            .select("block", "from_stop_id", "best")
            .distinct()
        )
        active_edges = edges.join(block_sources.select("block").distinct(), "block")
        reached = (
            repartition_if_small(
                active_edges.unionByName(block_sources, allowMissingColumns=True),
                "block",
            )
            .groupBy("block")
            .applyInArrow(_run_dijkstra, "stop_id string, minutes double")
        )
        best_times = stage(
            best_times.unionByName(reached, allowMissingColumns=True)
            .groupBy("stop_id")
            .agg(
                F.expr("count_if(is_hub) > 0 AS is_hub"),
                F.expr("least(min(best), min(minutes)) AS best"),
                F.expr("min(best) IS NULL OR min(minutes) < min(best) AS improved"),
            )
        )
    return best_times.selectExpr("stop_id", "is_hub", "best AS minutes_from_hub")


def _assign_blocks(hops: DataFrame) -> DataFrame:
    """Assign each edge a ``block`` by route. Skewed routes are salted across several blocks."""
    endpoint_cols = ["from_stop_id", "to_stop_id"]
    cost = F.col("median_run_minutes").alias("cost")
    edges = stage(
        hops.select(F.xxhash64("route_id").alias("block"), *endpoint_cols, cost)
    )
    skewed_blocks = find_skewed_groups(edges, ["block"])
    if skewed_blocks is None:
        return edges
    num_salts = F.ceil(F.col("group_rows") / get_group_limit(hops.sparkSession))
    salted_block = F.xxhash64("block", F.pmod(F.xxhash64(*endpoint_cols), num_salts))
    edges_with_counts = join_null_safe(edges, skewed_blocks, ["block"], "left")
    return stage(edges_with_counts.withColumn("block", salted_block).drop("group_rows"))


def _run_dijkstra(block: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over a block's edges, starting each source at its ``best`` time."""
    adjacency = defaultdict(list)
    heap = []
    best_times = {}
    columns = (
        block[name].to_numpy()
        for name in ("from_stop_id", "to_stop_id", "cost", "best")
    )
    for stop, next_stop, cost, best in zip(
        *map(np.ndarray.tolist, columns), strict=True
    ):
        if next_stop is None:
            heapq.heappush(heap, (best, stop))
        else:
            adjacency[stop].append((next_stop, cost))
    while heap:
        minutes, stop = heapq.heappop(heap)
        if stop not in best_times:
            best_times[stop] = minutes
            for next_stop, cost in adjacency[stop]:
                if next_stop not in best_times:
                    heapq.heappush(heap, (minutes + cost, next_stop))
    return pa.table(
        [list(best_times), list(best_times.values())], schema=_REACHED_STOPS_SCHEMA
    )
