"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed job would lose the table. Instead, every
write goes to a new folder, and a small versioned commit file then lists the folders that make up
the table. Readers use the latest commit. Files are immutable. Unreferenced folders can be deleted
by the run that wrote them, and ``unused_folders`` lists the rest.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbwatch.filesystem import Location, ManagedFolders
from kerbwatch.scale.concurrent import run_concurrently
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import is_small
from kerbwatch.session import preferring

logger = logging.getLogger(__name__)

_ROWS = "rows"
# Keeps the directory listing that finds the latest commit small after years of per-minute commits.
_COMMITS_PER_FOLDER = 1000
# With one open file per partition, a task buffers row groups instead of sorting its rows. Spark
# falls back to sorting the remaining rows once a task reaches this open-file limit.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 128
_WRITE_BUFFER_BYTES = 256 << 20
_ROW_GROUP_BYTES = 8 << 20
# Rows take over ten times their on-disk size in that sort, so use smaller input splits than usual.
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes", "32m"

Progress = tuple[str, int]
"""A progress marker: a writer's name and offset, such as a stream name and batch ID."""


@dataclass(frozen=True)
class Commit:
    """A store snapshot: the folders of each table or partition, schemas and writer progress."""

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class Store:
    """A folder with a commit log. An instance sees the snapshot it opened, plus its own commits.

    Uses optimistic concurrency: if another writer commits first, the next commit raises
    ``FileExistsError`` instead of overwriting that writer's changes, and the job can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        managed_folders: ManagedFolders | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own = managed_folders or ManagedFolders()
        self._commits = Location(spark, f"{self.path}/commits")
        self.commit = self._commit_at(self._newest_version())

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self.commit.version == 0

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return reader functions by table name. A partitioned table is named after its folder."""
        if _ROWS not in self.commit.schemas:
            return {
                name: partial(self._scan, name, folders)
                for name, folders in self.commit.parts.items()
            }
        return {
            self.path.rsplit("/", 1)[-1]: partial(
                self._scan, _ROWS, self._folders_in_use()
            )
        }

    def unused_folders(self) -> list[str]:
        """List data folders this snapshot does not reference: replaced, purged or uncommitted."""
        in_use = set(self._folders_in_use())
        data_dir = Location(self.spark, f"{self.path}/data")
        all_folders = (
            f"{write_id}/{part}"
            for write_id in data_dir.names()
            for part in self._written(write_id)
        )
        return [
            f"{data_dir.path}/{folder}"
            for folder in all_folders
            if folder not in in_use
        ]

    def _folders_in_use(self) -> list[str]:
        return [folder for folders in self.commit.parts.values() for folder in folders]

    def _written(self, write_id: str) -> list[str]:
        return Location(self.spark, f"{self.path}/data/{write_id}").names("[!_.]*")

    def _newest_version(self) -> int:
        for folder in reversed(self._commits.names()):
            if latest_file := self._commits.child(folder).last_name("*.json"):
                return int(latest_file.removesuffix(".json"))
        return 0

    def _commit_file(self, version: int) -> Location:
        return self._commits.child(
            f"{version // _COMMITS_PER_FOLDER:09d}/{version:012d}.json"
        )

    def _commit_at(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else Commit()
        )

    def _advance(
        self,
        parts: dict[str, list[str]],
        schemas: Mapping[str, StructType],
        progress: Progress | None = None,
    ) -> None:
        commit = Commit(
            self.commit.version + 1,
            parts,
            self.commit.schemas
            | {name: schema.jsonValue() for name, schema in schemas.items()},
            self.commit.progress | dict([progress] if progress else []),
        )
        self._commit_file(commit.version).create(json.dumps(asdict(commit)))
        previous_folders, self.commit = set(self._folders_in_use()), commit
        self._own.release(
            {
                f"{self.path}/data/{f}"
                for f in previous_folders - set(self._folders_in_use())
            }
        )
        logger.info("Committed version %d of %s.", commit.version, self.path)

    def _scan(self, schema_name: str, folders: Sequence[str]) -> DataFrame:
        if schema_name not in self.commit.schemas:
            raise FileNotFoundError(f"{self.path} holds no '{schema_name}' yet.")
        reader = self.spark.read.schema(
            StructType.fromJson(self.commit.schemas[schema_name])
        )
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return reader.option("recursiveFileLookup", True).parquet(*paths)


class TableSet(Store):
    """Named tables that are overwritten in full. One atomic commit can replace several."""

    def __contains__(self, name: str) -> bool:
        return name in self.commit.parts

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``FileNotFoundError`` if it has never been published."""
        return self._scan(name, self.commit.parts.get(name, []))

    def publish(self, **tables: DataFrame) -> None:
        """Replace the given tables atomically. If any write fails, none is replaced."""
        write_id = uuid4().hex
        folders = {name: f"{write_id}/{name}" for name in tables}
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, f"{self.path}/data/{folders[name]}")
                for name, df in tables.items()
            ),
        )
        self._own.record(Location(self.spark, f"{self.path}/data/{write_id}"), tables)
        self._advance(
            self.commit.parts | {name: [folder] for name, folder in folders.items()},
            {name: df.schema for name, df in tables.items()},
        )


class PartitionedTable(Store):
    """A table whose updates read and write only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        managed_folders: ManagedFolders | None = None,
    ):
        super().__init__(spark, path, managed_folders)
        self._partitioning = partition_expr

    @property
    def partitions(self) -> list[str]:
        return sorted(self.commit.parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        selected = self.partitions if partitions is None else sorted(partitions)
        return self._scan(
            _ROWS, [f for name in selected for f in self.commit.parts.get(name, [])]
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values in ``df``. Their count grows with time span, not volume."""
        return sorted(
            name for (name,) in df.select(self._partitioning).distinct().collect()
        )

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions that were added, rewritten or dropped after ``version``."""
        previous = self._commit_at(version).parts
        current = self.commit.parts
        return sorted(
            name
            for name in previous | current
            if previous.get(name) != current.get(name)
        )

    def has_applied(self, progress: Progress | None) -> bool:
        """Return whether the writer has already committed this progress marker or a later one."""
        return (
            progress is not None
            and self.commit.progress.get(progress[0], -1) >= progress[1]
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        progress: Progress | None = None,
        is_ordered: bool = False,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, unless ``progress`` is already applied.

        Set ``is_ordered`` if the rows are roughly sorted by partition, to avoid a shuffle. A large
        ``df`` is then read twice, so it should be a plain scan or a staged DataFrame.
        """
        if self.has_applied(progress):
            return
        write_id = uuid4().hex
        output_df = df.withColumn("part", self._partitioning)
        path = f"{self.path}/data/{write_id}"
        # Rebalancing produces evenly sized files and splits a skewed partition across tasks.
        rebalanced = output_df.hint("rebalance", "part")
        if is_small(df):
            rebalanced.write.partitionBy("part").parquet(path)
        elif (
            is_ordered
            and (num_partitions := len(self.partitions_of(df))) < _MAX_OPEN_FILES
        ):
            _write_unsorted(output_df, path, num_partitions + 1)
        else:
            _write_unsorted(rebalanced, path, _WRITE_BUFFER_BYTES // _ROW_GROUP_BYTES)
        parts = {
            name: folders
            for name, folders in self.commit.parts.items()
            if name not in partitions
        }
        written_folders = self._written(write_id)
        self._own.record(Location(self.spark, path), written_folders)
        for folder in written_folders:
            name = folder.removeprefix("part=")
            parts[name] = [*parts.get(name, []), f"{write_id}/{folder}"]
        if parts != self.commit.parts or progress or self.is_new:
            self._advance(parts, {_ROWS: df.schema}, progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.replace((), df, progress)

    def consolidate(self) -> None:
        """Compact each partition except the last into a single folder. The data is unchanged."""
        if to_compact := [
            name for name in self.partitions[:-1] if len(self.commit.parts[name]) > 1
        ]:
            self.replace(to_compact, self.read(to_compact))

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Idempotently append the rows whose ``keys`` do not yet exist in their partition.

        Returns all partitions covered by ``df``, whether or not any rows were added to them.
        """
        if not self.partitions:
            self.append(df)
            return self.partitions
        df = stage(df)
        if affected_partitions := self.partitions_of(df):
            existing_keys = self.read(affected_partitions).select(*keys).distinct()
            self.append(join_null_safe(df, existing_keys, keys, "left_anti"))
        return affected_partitions

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the partitions covered by ``df`` with ``merge_fn(existing_df, df)``."""
        if self.has_applied(progress):
            return
        affected_partitions = []
        if self.partitions:
            df = stage(df)
            affected_partitions = self.partitions_of(df)
            df = merge_fn(self.read(affected_partitions), df)
        self.replace(affected_partitions, df, progress)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``. The keys must determine a row's partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                join_null_safe(existing_df, updates_df.select(*keys), keys, "left_anti")
            )

        self.merge(df, apply_updates, progress)


def _write_unsorted(df: DataFrame, path: str, max_open_files: int) -> None:
    """Write Parquet partitioned by ``part``. A task's open files share a fixed buffer budget."""
    spark = df.sparkSession
    writer = df.write.partitionBy("part")
    row_group_bytes = min(_WRITE_BUFFER_BYTES // max_open_files, _ROW_GROUP_BYTES)
    with preferring(spark, _CONCURRENT_WRITERS_CONF, str(max_open_files)), preferring(
        spark, *_MAX_PARTITION_BYTES_SETTING
    ):
        writer.option("parquet.block.size", row_group_bytes).parquet(path)
