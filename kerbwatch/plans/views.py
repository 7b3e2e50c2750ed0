"""Intermediate views used to build the reports and marts."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.operators import arrivals, congestion, health, pings, punctuality
from kerbwatch.operators.shapes import build_shape_lines
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.scratch import COMPACT_WRITE_OPTIONS, stage, stage_if_large
from kerbwatch.sources.inputs import DataFolder

NetworkReader = Callable[[str], DataFrame]
"""Reads a network table by name: ``routes``, ``stops``, ``trips``, ``stop_times`` or ``shapes``."""


def make_network_reader(folder: DataFolder) -> NetworkReader:
    """Return a reader for a data folder's network tables that builds shapes from shape points."""

    def read_table(name: str) -> DataFrame:
        return (
            build_shape_lines(folder.read("shape_points"))
            if name == "shapes"
            else folder.read(name)
        )

    return read_table


@dataclass
class Views:
    """Views over a snapshot of the ping log and network, for the window ending at ``as_of``.

    Views are built lazily. Most outputs read the segment baselines and scored arrivals repeatedly,
    so these two are staged on first access to avoid recomputation.
    """

    log: DataFrame
    network: NetworkReader
    as_of: datetime | None
    rules: Rules = DEFAULT_RULES

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> Self:
        folder = DataFolder(spark, data_dir)
        pings_df = folder.read("pings")
        return cls(
            pings_df, make_network_reader(folder), pings.latest_fetch(pings_df), rules
        )

    def copy(self) -> Self:
        """Return a copy with no cached views, for jobs that clean up their staged data."""
        return replace(self)

    def before(self, cutoff: Column) -> Self:
        """Return views over the same window, limited to pings fetched before ``cutoff``."""
        return replace(self, log=self.log.filter(F.col("fetch_time") < cutoff))

    def at(self, as_of: datetime | None) -> Self:
        """Return views over the same inputs, with the window ending at ``as_of``."""
        return replace(self, as_of=as_of)

    @property
    def recent(self) -> DataFrame:
        return self.log.filter(pings.in_window(self.as_of, self.rules))

    @cached_property
    def tracked(self) -> DataFrame:
        return pings.tracked(self.recent)

    @cached_property
    def directed_pings(self) -> DataFrame:
        return congestion.with_trip_paths(self.tracked, self.network("trips"))

    @cached_property
    def baselines(self) -> DataFrame:
        return stage(congestion.compute_segment_baselines(self.directed_pings))

    @cached_property
    def scored_pings(self) -> DataFrame:
        return congestion.score_pings(self.directed_pings, self.baselines, self.rules)

    @cached_property
    def flagged_pings(self) -> DataFrame:
        """Pings with the bottleneck flag, for outputs that do not need the full score."""
        return congestion.flag_pings(self.directed_pings, self.baselines, self.rules)

    @cached_property
    def first_arrivals(self) -> DataFrame:
        return arrivals.first_arrivals(self.tracked, self.rules)

    @cached_property
    def scored_arrivals(self) -> DataFrame:
        stop_times_df = self.network("stop_times")
        return stage(
            arrivals.score_first_arrivals(self.tracked, stop_times_df, self.rules),
            COMPACT_WRITE_OPTIONS,
        )

    def prepared(self) -> Self:
        """Materialize the two staged views concurrently, for outputs that need both."""
        spark = self.log.sparkSession
        run_concurrently(
            spark, lambda: self.flagged_pings, lambda: self.scored_arrivals
        )
        return self


class WholeLogViews(Views):
    """Views over the full ping log, with no time window filter."""

    @property
    def recent(self) -> DataFrame:
        return self.log


class MartViews(Views):
    """Views that build the three marts, accounting for duplicate routes in the loaded network."""

    _staged_baselines: DataFrame | None = None

    @cached_property
    def baselines(self) -> DataFrame:
        return self._baselines_of(self.directed_pings)

    @cached_property
    def flagged_pings(self) -> DataFrame:
        """Flagged pings with only the required columns. Reads the log and joins trips only once."""
        return self._flagged("shape_id", "vehicle_id")

    def congestion_analysis(self) -> DataFrame:
        return congestion.build_analysis_view(self.scored_pings, self.network("routes"))

    def otp_hourly(self) -> DataFrame:
        spark = self.log.sparkSession
        return self._hourly_table(
            *run_concurrently(spark, self._flagged, self._hourly_arrivals)
        )

    def corridor_performance(self) -> DataFrame:
        return self._corridor_table(self.flagged_pings)

    def ingestion_health(self) -> DataFrame:
        return health.ingestion_health(self.tracked, self.rules)

    def marts(self) -> dict[str, DataFrame]:
        """Return all three marts keyed by name, scoring the pings only once."""
        spark = self.log.sparkSession
        flagged_df = self.prepared().flagged_pings
        hourly_df, corridors_df = run_concurrently(
            spark,
            lambda: self._hourly_table(flagged_df, self.scored_arrivals),
            lambda: self._corridor_table(flagged_df),
        )
        return {
            "otp_hourly": hourly_df,
            "corridor_performance": corridors_df,
            "ingestion_health": self.ingestion_health(),
        }

    def tested_views(self) -> dict[str, DataFrame]:
        """Return the views that have data quality checks, with the columns those checks read."""
        congestion_df = congestion.with_route_names(
            self.flagged_pings, self.network("routes")
        )
        return {"congestion_analysis": congestion_df}

    def _flagged(self, *extra_cols: str) -> DataFrame:
        required_cols = (
            *congestion.SEGMENT_KEYS,
            "ping_timestamp",
            "vehicle_speed_mps",
            *extra_cols,
        )
        projected_df = stage_if_large(
            self.directed_pings.select(*required_cols), COMPACT_WRITE_OPTIONS
        )
        return congestion.flag_pings(
            projected_df, self._baselines_of(projected_df), self.rules
        )

    def _baselines_of(self, directed_df: DataFrame) -> DataFrame:
        """Stage the baselines from the first ``directed_df`` passed in and reuse them afterwards."""
        if self._staged_baselines is None:
            baselines_df = congestion.compute_segment_baselines(directed_df)
            routes_df = self.network("routes")
            self._staged_baselines = stage(
                congestion.adjust_for_duplicate_routes(baselines_df, routes_df)
            )
        return self._staged_baselines

    def _hourly_arrivals(self) -> DataFrame:
        arrivals_df = arrivals.score_first_arrivals(
            self.tracked, self.network("stop_times"), self.rules
        )
        return stage(
            punctuality.select_hourly_inputs(arrivals_df), COMPACT_WRITE_OPTIONS
        )

    def _hourly_table(self, flagged_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        congestion_df = congestion.compute_hourly_congestion(flagged_df)
        routes_df = self.network("routes")
        return punctuality.compute_hourly_performance(
            arrivals_df, congestion_df, routes_df, self.rules
        )

    def _corridor_table(self, flagged_df: DataFrame) -> DataFrame:
        routes_df = self.network("routes")
        shapes_df = self.network("shapes")
        return congestion.corridor_performance(flagged_df, routes_df, shapes_df)
