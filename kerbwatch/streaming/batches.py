"""Shared streaming utilities: micro-batch processing and incremental refresh of derived tables.

Rows can arrive days late and must not be dropped, so no watermark is used. State that would
otherwise grow without bound is kept in hourly or daily table partitions instead of the state
store. Each batch reads and rewrites only the partitions that its rows can affect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbwatch.filesystem import Location
from kerbwatch.scale.scratch import scratch_scope, stage
from kerbwatch.sources.store import PartitionedTable, Progress
from kerbwatch.sources.warehouse import Warehouse

_SOURCE_VERSION_KEY = "source_version"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    Attributes:
        name: Identifies the job's checkpoint in the warehouse and its progress markers in tables.
        handle: Takes a batch and its progress marker. Batches may be replayed after a restart, so
            it must either be idempotent or pass the marker to the table it writes to.
        result: Reads the latest stored result.
        stateful: Whether ``stream`` is an aggregation, whose batches contain its updated rows.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    handle: Callable[[DataFrame, Progress | None], None]
    result: Callable[[], DataFrame]
    stateful: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint with trigger interval ``every`` (``availableNow`` if unset)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update" if self.stateful else "append")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, (self.name, batch_id))
            )
            .option("checkpointLocation", self.warehouse.stream_checkpoint(self.name))
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all currently available input and return the stored result."""
        self.start().awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No input files have arrived yet. Process an empty batch to create the job's tables.
            self._apply(
                self.warehouse.spark.createDataFrame([], self.stream.schema), None
            )
            return self.result()

    def _apply(self, batch_df: DataFrame, progress: Progress | None) -> None:
        if progress:
            self._require_first_checkpoint()
        with scratch_scope(self.warehouse.spark):
            # State must be updated exactly once per batch, even if the handler rereads the batch.
            self.handle(stage(batch_df) if self.stateful else batch_df, progress)
        self.warehouse.free_superseded()

    def _require_first_checkpoint(self) -> None:
        """Check that the job still uses its original checkpoint, recording it on the first run.

        A new checkpoint restarts batch IDs at 0, so tables would skip its batches as replays.
        """
        root = Location(self.warehouse.spark, self.warehouse.path)
        checkpoint = Location(root.spark, self.warehouse.stream_checkpoint(self.name))
        query_id = checkpoint.child("metadata").read_text()
        stream_ids_dir = root.child("stream_ids")
        if not stream_ids_dir.names(self.name):
            stream_ids_dir.child(self.name).create(query_id)
        elif stream_ids_dir.child(self.name).read_text() != query_id:
            raise RuntimeError(
                f"{checkpoint.path} is not the checkpoint that built the tables of '{self.name}'. "
                "Restore that one, or start the job in a new warehouse."
            )


def get_pending_partitions(
    derived: PartitionedTable, source: PartitionedTable
) -> tuple[list[str], Progress]:
    """Return ``source`` partitions not yet applied to ``derived``, and the progress to commit."""
    last_applied_version = derived.commit.progress.get(_SOURCE_VERSION_KEY, 0)
    return source.changed_since(last_applied_version), (
        _SOURCE_VERSION_KEY,
        source.commit.version,
    )


def catch_up(
    derived: PartitionedTable,
    source: PartitionedTable,
    build: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild each partition of ``derived`` whose matching ``source`` partition has changed.

    No cross-table transaction is needed: the next call completes any interrupted refresh.
    """
    stale_partitions, progress = get_pending_partitions(derived, source)
    if not derived.has_applied(progress):
        derived.replace(
            stale_partitions, build(source.read(stale_partitions)), progress
        )
