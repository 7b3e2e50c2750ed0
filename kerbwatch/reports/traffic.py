"""Reports on speeds and bottlenecks."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import congestion, hotspots, pings, sketches, stop_zones
from kerbwatch.plans.views import MartViews, Views
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse


def routed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tracked pings with trip shape, direction and route names."""
    views = Views.of_folder(spark, data_dir)
    return congestion.with_route_names(views.directed_pings, views.network("routes"))


def segment_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean and standard deviation of speed per segment, for scoring live pings.

    A segment is identified by route, direction and stop sequence.
    """
    baselines_df = congestion.compute_segment_baselines(
        Views.of_folder(spark, data_dir).directed_pings
    )
    marts = Warehouse.fresh(spark).marts()
    marts.publish(segment_speed_stats=baselines_df)
    return marts.read("segment_speed_stats")


def congestion_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked ping with its speed z-score and bottleneck flag.

    Low speeds are flagged only where traffic normally flows, not on consistently slow segments.
    """
    return MartViews.of_folder(spark, data_dir).congestion_analysis()


def congestion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bottleneck pings per route and UTC hour.

    Unlike the hourly mart, this includes hours with no scored arrivals.
    """
    return congestion.compute_hourly_congestion(
        Views.of_folder(spark, data_dir).flagged_pings
    )


def daily_congestion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide bottleneck share and median speed per local date and hour.

    Each date's worst hour is flagged to highlight recurring rush hours.
    """
    return congestion.compute_daily_trend(
        Views.of_folder(spark, data_dir).flagged_pings
    )


def worst_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 corridors by share of bottleneck pings.

    Corridors with fewer than 30 pings are excluded as too noisy.
    """
    return congestion.rank_worst_corridors(
        MartViews.of_folder(spark, data_dir).corridor_performance()
    )


def persistent_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments with bottlenecks on at least two dates, with their worst hour and position.

    Recurring bottlenecks suggest a problem with the road rather than a one-off incident.
    """
    views = Views.of_folder(spark, data_dir)
    return congestion.find_persistent_bottlenecks(views.flagged_pings, views.baselines)


def bottleneck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of two or more consecutive bottleneck pings per vehicle, with their duration.

    This distinguishes one long traffic jam from many short ones.
    """
    views = Views.of_folder(spark, data_dir)
    return congestion.find_bottleneck_episodes(views.tracked, views.flagged_pings)


def bottleneck_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and bottlenecks per 0.005-degree grid cell, for cells with a bottleneck.

    Routes that share a street are aggregated together.
    """
    return hotspots.build_heatmap(Views.of_folder(spark, data_dir).flagged_pings)


def bottleneck_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each congested grid cell with its zone, using connected components.

    Congestion along a street is then reported as one zone instead of many separate cells.
    """
    return hotspots.label_connected_zones(
        hotspots.filter_hotspot_cells(bottleneck_heatmap(spark, data_dir))
    )


def stop_zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion metrics within 100 metres of each stop.

    Pings are matched to the nearest stop on any route, without relying on reported stop sequences.
    """
    views = Views.of_folder(spark, data_dir)
    return stop_zones.compute_zone_congestion(views.tracked, views.network("stops"))


def approx_corridor_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 15th percentile speed per corridor over the full ping log.

    Uses one fixed-size sketch per corridor, regardless of history length.
    """
    folder = DataFolder(spark, data_dir)
    directed_df = congestion.with_trip_paths(
        pings.tracked(folder.read("pings")), folder.read("trips")
    )
    return sketches.estimate_corridor_speeds(directed_df)
