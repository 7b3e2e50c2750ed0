"""The command line. Each command is one job, meant to be started by cron or any other scheduler."""

import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.plans import dashboard, forecasting, jobs, sql_views
from kerbwatch.plans.views import MartViews
from kerbwatch.reports.catalog import REPORTS
from kerbwatch.rules import DEFAULT_RULES, Rules
from kerbwatch.session import build_session
from kerbwatch.sources.inputs import (
    FILES_PER_BATCH,
    DataFolder,
    read_responses,
    read_table,
)
from kerbwatch.sources.timetable_files import (
    IncompleteTimetableError,
    read_package_lines,
)
from kerbwatch.sources.warehouse import Warehouse
from kerbwatch.streaming.catalog import STREAM_JOBS


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, from ``arguments`` or else from those of the process."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbwatch").setLevel(logging.INFO)
    try:
        options.command(Commands(build_session(options.master), options))
    except FileNotFoundError as missing:
        sys.exit(f"kerbwatch: {missing} Run the job that stores it first.")
    except FileExistsError as taken:
        sys.exit(
            f"kerbwatch: another job has just committed {taken}. Run this one again."
        )
    except IncompleteTimetableError as refused:
        sys.exit(f"kerbwatch: {refused} The stored network is unchanged.")


@dataclass(frozen=True)
class Commands:
    """One method per command. Its docstring is the command's help."""

    spark: SparkSession
    options: Namespace

    def realtime(self) -> None:
        """The every-minute run: ingest, purge, then rebuild and test the result tables."""
        self.ingest()
        self.marts()

    def weekly(self) -> None:
        """The weekly run: reload the network, then rebuild and test the result tables."""
        self.network()
        self.marts()

    def ingest(self) -> None:
        """Append fetched vehicle positions to the ping log and purge what has expired."""
        if self.options.frames:
            frames = read_table(self.spark, "feed_frames", self.options.frames)
            jobs.ingest_frames(self._warehouse, frames, self._rules)
        else:
            jobs.ingest_payloads(self._warehouse, self._payloads(), self._rules)

    def network(self) -> None:
        """Replace the five network tables from timetable files, if every package is complete."""
        if self.options.allow_incomplete:
            jobs.load_network(self._warehouse, self._timetable())
        elif not (
            admission := jobs.validate_and_load_network(
                self._warehouse, self._timetable()
            )
        ).published:
            admission.files.filter("status != 'ok'").show(truncate=False)
            raise IncompleteTimetableError("The timetable lacks files or columns.")

    def marts(self) -> None:
        """Rebuild and test the three result tables from the stored log and network."""
        jobs.refresh_marts(self._warehouse, self._views())

    def dashboard(self) -> None:
        """Serve the headline, fleet, stop and congestion panels from the stored tables."""
        self._emit(dashboard.build_all_panels(self._views()))

    def audit(self) -> None:
        """Test the stored tables without rebuilding them, and report their size and freshness."""
        self._emit(dashboard.audit(self._warehouse, self._views()))

    def import_log(self) -> None:
        """Start an empty ping log from an existing table of pings."""
        jobs.import_log(
            self._warehouse, read_table(self.spark, "pings", self.options.pings)
        )

    def backfill(self) -> None:
        """Fill gaps in the ping log from archived responses."""
        jobs.backfill_log(self._warehouse, self._payloads())

    def purge(self) -> None:
        """Delete expired rows from the ping log."""
        self._warehouse.ping_log().purge(self._rules.window)

    def compact(self) -> None:
        """Rewrite the log with one report per vehicle and fetch."""
        self._warehouse.ping_log().compact()

    def history(self) -> None:
        """Keep the window's hourly results and vehicle summaries beyond the purge."""
        views = self._views()
        jobs.upsert_otp_history(self._warehouse, views)
        jobs.upsert_vehicle_sketches(self._warehouse, views.log)

    def train(self) -> None:
        """Fit and store the delay forecast and the bottleneck risk model."""
        forecasting.train_models(self._warehouse, self._views())

    def unused(self) -> None:
        """List the data folders that no table reads any more."""
        for folder in self._warehouse.unused_folders():
            print(folder)

    def sql(self) -> None:
        """Run Spark SQL on the stored tables and the views between them."""
        words = set(re.findall(r"\w+", self.options.statement.lower()))
        sql_views.register_views(self._warehouse, words, self._rules)
        self._emit(self.spark.sql(self.options.statement))

    def stream(self) -> None:
        """Run a streaming job on the files that land in a data folder."""
        folder = DataFolder(self.spark, self.options.data, self.options.files_per_batch)
        warehouse = Warehouse(
            self.spark, self.options.warehouse, self.options.free_storage
        )
        job = STREAM_JOBS[self.options.job](folder, warehouse, self._rules)
        job.start(self.options.every).awaitTermination()

    def report(self) -> None:
        """Compute one report from a data folder, by the default rules."""
        self._emit(REPORTS[self.options.name](self.spark, self.options.data))

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def _rules(self) -> Rules:
        return Rules(
            zone=self.options.zone, window=timedelta(hours=self.options.window_hours)
        )

    def _views(self) -> MartViews:
        return jobs.load_stored_views(self._warehouse, rules=self._rules)

    def _timetable(self) -> DataFrame:
        if self.options.packages:
            return read_package_lines(self.spark, self.options.packages)
        return read_table(self.spark, "schedule_lines", self.options.lines)

    def _payloads(self) -> DataFrame:
        if self.options.responses:
            return read_responses(self.spark, self.options.responses)
        return read_table(self.spark, "feed_payloads", self.options.payloads)

    def _emit(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=40)


_INPUTS = {
    "frames": "Parquet files of decoded frames",
    "payloads": "Parquet files of raw responses",
    "responses": "GTFS-Realtime files as downloaded, named by fetch time like 20241104T081500.pb",
    "packages": "GTFS zip files or unpacked folders, one per operator",
    "lines": "Parquet files of numbered timetable lines",
    "pings": "Parquet files of pings",
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kerbwatch", description="Transit telemetry analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable[[Commands], None]) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        added.set_defaults(command=method)
        return added

    def job(method: Callable[[Commands], None], *inputs: str) -> ArgumentParser:
        added = command(method)
        added.add_argument("warehouse", help="folder of the stored tables")
        added.add_argument(
            "--zone", default=DEFAULT_RULES.zone, help="time zone of the timetable"
        )
        hours = DEFAULT_RULES.window / timedelta(hours=1)
        added.add_argument(
            "--window-hours", type=float, default=hours, help="length of the window"
        )
        if inputs:
            one_of = added.add_mutually_exclusive_group(required=True)
            for name in inputs:
                one_of.add_argument(
                    f"--{name}", nargs="+", metavar="PATH", help=_INPUTS[name]
                )
        return added

    job(Commands.realtime, "frames", "payloads", "responses")
    weekly = job(Commands.weekly, "packages", "lines")
    job(Commands.ingest, "frames", "payloads", "responses")
    network = job(Commands.network, "packages", "lines")
    job(Commands.marts)
    job(Commands.import_log, "pings")
    job(Commands.backfill, "payloads", "responses")
    job(Commands.purge)
    job(Commands.compact)
    job(Commands.history)
    job(Commands.train)
    job(Commands.unused)
    for loading in (weekly, network):
        loading.add_argument(
            "--allow-incomplete", action="store_true", help="skip the admission"
        )

    stream = job(Commands.stream)
    stream.add_argument(
        "job", choices=STREAM_JOBS, metavar="job", help="one of %(choices)s"
    )
    stream.add_argument("data", help="folder of the input tables")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when input runs out"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--free-storage", action="store_true", help="delete its own unused files"
    )

    sql = job(Commands.sql)
    sql.add_argument(
        "statement", help=f"over any stored table, or {', '.join(sql_views.VIEWS)}"
    )

    report = command(Commands.report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    report.add_argument("data", help="folder of the input tables")

    for with_result in (sql, report, job(Commands.dashboard), job(Commands.audit)):
        with_result.add_argument(
            "--output", help="new Parquet folder; by default show a few rows"
        )
    return parser
