"""Cluster routes by their time-of-day speed profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.clock import local_hour
from kerbwatch.operators.congestion import PAST_FIRST_STOP_FILTER
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.percentiles import summarise
from kerbwatch.scale.scratch import stage, stage_if_large

# The local hours covered by each profile period.
PERIODS = {
    "morning_mps": [*range(6, 10)],
    "midday_mps": [*range(10, 15)],
    "evening_mps": [*range(15, 19)],
    "night_mps": [*range(19, 24), *range(6)],
}

_KMEANS_RESTARTS = 10


def build_route_profiles(
    tracked_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each route's median speed per period, using its all-day median for empty periods."""
    speed = F.col("vehicle_speed_mps")
    speed_counts = (
        tracked_pings.filter(
            f"route_id != '' AND {PAST_FIRST_STOP_FILTER} AND vehicle_speed_mps IS NOT NULL"
        )
        .withColumns(
            {"hour": local_hour("ping_timestamp", rules.zone), "all_day": speed}
        )
        .withColumns(
            {
                p: F.when(F.col("hour").isin(hours), speed)
                for p, hours in PERIODS.items()
            }
        )
        .groupBy("route_id", "all_day", *PERIODS)
        .count()
    )
    median_specs = {period: (period, 0.5) for period in ("all_day", *PERIODS)}
    medians = summarise(
        stage_if_large(speed_counts), ["route_id"], weight="count", **median_specs
    )
    return medians.select(
        "route_id", *(F.coalesce(p, "all_day").alias(p) for p in PERIODS)
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster_id``, with k capped at the number of distinct profiles."""
    points = stage(profiles).withColumn("features", array_to_vector(F.array(*PERIODS)))
    num_clusters = points.select(*PERIODS).distinct().limit(max_clusters).count()
    if num_clusters < 2:
        return points.select(*profiles.columns, F.lit(0).alias("cluster_id"))
    # An initialisation occasionally produces an empty cluster; retry with the next seed.
    for seed in range(_KMEANS_RESTARTS):
        kmeans = KMeans(k=num_clusters, seed=seed, initSteps=max_clusters, maxIter=300)
        model = kmeans.setPredictionCol("cluster_id").fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).drop("features")
