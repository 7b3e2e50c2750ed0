"""The stored log of vehicle positions, with retention and compaction."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.filesystem import ManagedFolders
from kerbwatch.functions.clock import timestamp_literal
from kerbwatch.operators.pings import latest_fetch, deduplicate_reports
from kerbwatch.sources.inputs import read_table
from kerbwatch.sources.partitioning import hour_partition, hour_partition_name
from kerbwatch.sources.schemas import PING_COLUMNS
from kerbwatch.sources.store import PartitionedTable, Progress

# Provenance columns stored with each report, and their default SQL expressions.
_PROVENANCE_DEFAULTS = {
    "frame_id": "CAST(NULL AS BIGINT)",
    "backfilled": "false",
    "copies": "1L",
}
_RETENTION_CUTOFF_KEY = "kept_from"
_MICROSECOND = timedelta(microseconds=1)


class PingLog(PartitionedTable):
    """Pings partitioned by hour. Appends write only new rows, and purges rewrite no data."""

    def __init__(
        self, spark: SparkSession, path: str, folders: ManagedFolders | None = None
    ):
        super().__init__(spark, path, hour_partition("fetch_time"), folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._unexpired(super().read(partitions))

    def rows_on_disk(self) -> DataFrame:
        """Return the ``fetch_time`` of every row on disk, including expired and superseded rows."""
        reader = self.spark.read.schema("fetch_time timestamp_ntz")
        return reader.option("recursiveFileLookup", True).parquet(f"{self.path}/data")

    def pings(self, *provenance_cols: str) -> DataFrame:
        """Return the logged pings, optionally with ``frame_id``, ``backfilled`` or ``copies``."""
        log_df = (
            _to_log_rows(read_table(self.spark, "pings", []))
            if self.is_new
            else self.read()
        )
        return log_df.select(*PING_COLUMNS, *provenance_cols)

    def latest_fetch(self) -> datetime | None:
        return (
            latest_fetch(self.read(self.partitions[-1:])) if self.partitions else None
        )

    def add(self, pings: DataFrame, progress: Progress | None = None) -> None:
        """Append pings without deduplicating them."""
        self.replace(
            (), _to_log_rows(self._unexpired(pings)), progress, is_ordered=True
        )

    def add_frames(self, reports: DataFrame) -> list[str]:
        """Append reports of frames not yet logged. Return the hours of all frames, new or not."""
        log_df = _to_log_rows(self._unexpired(reports))
        return self.append_missing(log_df, ["frame_id", "fetch_time"])

    def backfill(self, reports: DataFrame) -> None:
        """Append reports whose vehicle and fetch time are not already in the log."""
        backfill_df = self._unexpired(reports).withColumn("backfilled", F.lit(True))
        self.append_missing(_to_log_rows(backfill_df), ["fetch_time", "vehicle_id"])

    def purge(self, retention: timedelta) -> None:
        """Delete rows fetched more than ``retention`` before the latest fetch.

        Older partitions are dropped without a scan. Expired rows in the cutoff partition are
        filtered on read until it fully expires. Later appends ignore pings from before the cutoff.
        """
        latest_fetch_time = self.latest_fetch()
        if latest_fetch_time is None:
            return
        cutoff = latest_fetch_time - retention
        progress = _RETENTION_CUTOFF_KEY, (cutoff - datetime.min) // _MICROSECOND
        if not self.has_applied(progress):
            retained = {
                hour: entry
                for hour, entry in self.commit.parts.items()
                if hour >= hour_partition_name(cutoff)
            }
            self._advance(retained, {}, progress)

    def compact(self) -> None:
        """Compact the log into a few files, deduplicating reports by vehicle and fetch."""
        if self.partitions:
            self.replace(self.partitions, deduplicate_reports(self.read()))

    def _unexpired(self, pings: DataFrame) -> DataFrame:
        if _RETENTION_CUTOFF_KEY not in self.commit.progress:
            return pings
        cutoff = (
            datetime.min + self.commit.progress[_RETENTION_CUTOFF_KEY] * _MICROSECOND
        )
        return pings.filter(F.col("fetch_time") >= timestamp_literal(cutoff))


def _to_log_rows(pings: DataFrame) -> DataFrame:
    provenance_exprs = (
        name if name in pings.columns else f"{default} AS {name}"
        for name, default in _PROVENANCE_DEFAULTS.items()
    )
    return pings.selectExpr(*PING_COLUMNS, *provenance_exprs)
