"""Storage layout for the tables, models and checkpoints written by jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.filesystem import Location, ManagedFolders
from kerbwatch.functions.clock import timestamp_literal
from kerbwatch.scale.scratch import get_checkpoint_dir
from kerbwatch.sources.ping_log import PingLog
from kerbwatch.sources.store import PartitionedTable, Store, TableSet


class Warehouse:
    """A shared folder containing ``tables``, fitted ``models`` and checkpoints for ``streams``.

    Each accessor opens the latest snapshot of its table. With ``frees_storage``, jobs finish by
    deleting files that were written through this instance and are no longer referenced by any
    table. This fails any query still reading those files, so it is disabled by default.
    """

    def __init__(self, spark: SparkSession, path: str, frees_storage: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own = ManagedFolders() if frees_storage else None

    @classmethod
    def fresh(cls, spark: SparkSession, pings: DataFrame | None = None) -> Warehouse:
        """Create a warehouse in the cluster's checkpoint folder, seeding its log with ``pings``."""
        path = f"{get_checkpoint_dir(spark)}/kerbwatch-warehouse-{uuid4().hex}"
        warehouse = cls(spark, path, frees_storage=True)
        if pings is not None:
            warehouse.ping_log().add(pings)
        return warehouse

    def ping_log(self) -> PingLog:
        return PingLog(self.spark, self._table_path("ping_log"), self._own)

    def network(self) -> TableSet:
        """Open the ``stops``, ``routes``, ``trips``, ``stop_times`` and ``shapes`` tables."""
        return self.table_set("network")

    def marts(self) -> TableSet:
        """Open the data marts that dashboards read."""
        return self.table_set("marts")

    def quarantine(self) -> TableSet:
        """Open the quarantine for timetable lines that the latest load could not parse."""
        return self.table_set("quarantine")

    def model(self, name: str) -> TableSet:
        """Open the tables of a fitted model."""
        return TableSet(self.spark, f"{self.path}/models/{name}")

    def table_set(self, name: str) -> TableSet:
        return TableSet(self.spark, self._table_path(name), self._own)

    def table(self, name: str, partition_expr: Column) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self._table_path(name), partition_expr, self._own
        )

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.path}/streams/{name}"

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a reader function for each stored table, keyed by table name."""
        stores = self._stores("tables")
        readers = {
            name: read for store in stores for name, read in store.readers().items()
        }
        return readers | (
            {"ping_log": self.ping_log().read} if "ping_log" in readers else {}
        )

    def free_superseded(self) -> None:
        """Delete this run's purged and replaced files if ``frees_storage`` is enabled."""
        if self._own:
            self._own.remove_released()

    def table_sizes(self, **time_columns: str) -> DataFrame:
        """Return the row count, file count and size in bytes of each stored table.

        ``time_columns`` optionally maps table names to timestamp columns. The maximum of each is
        computed in the same pass and returned as ``newest_time``.
        """
        per_table_stats = (
            read()
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .agg(
                F.count("*").alias("count"),
                F.max(time_columns.get(name, timestamp_literal(None))).alias(
                    "newest_time"
                ),
            )
            .agg(
                F.lit(name).alias("table_name"),
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.count("*").alias("files"),
                F.zeroifnull(F.sum("file_size")).alias("bytes"),
                F.max("newest_time").alias("newest_time"),
            )
            for name, read in self.readers().items()
        )
        base_schema = "table_name string, row_count bigint, files bigint, bytes bigint"
        empty_df = self.spark.createDataFrame(
            [], f"{base_schema}, newest_time timestamp_ntz"
        )
        stats_df = reduce(DataFrame.unionByName, per_table_stats, empty_df)
        return stats_df if time_columns else stats_df.drop("newest_time")

    def unused_folders(self) -> list[str]:
        """List the folders that no table or model currently references."""
        stores = self._stores("tables") + self._stores("models")
        return [folder for store in stores for folder in store.unused_folders()]

    def _stores(self, subfolder: str) -> list[Store]:
        folder = Location(self.spark, f"{self.path}/{subfolder}")
        return [Store(self.spark, folder.child(name).path) for name in folder.names()]

    def _table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"
