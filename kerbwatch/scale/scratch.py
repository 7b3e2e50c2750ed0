"""Stage intermediate results in the cluster's shared checkpoint directory.

A DataFrame that is read several times, or whose lineage grows in a loop, is written as Parquet.
Unlike caching, this survives executor loss, lets later steps prune columns, and gives the
planner the actual size before it decides whether to broadcast.
"""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.filesystem import TemporaryFolder
from kerbwatch.scale.sizes import is_small
from kerbwatch.session import preferring

# For the largest results, where disk usage matters more than compression time.
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}
# For megabyte-sized rows, which Parquet would otherwise write and read hundreds at a time.
LARGE_ROW_WRITE_OPTIONS = COMPACT_WRITE_OPTIONS | {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Parquet's write buffer size for a single open file.
_ROW_GROUP_BYTES = 128 << 20

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbwatch-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=1)
def _get_session_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


def stage(frame: DataFrame, layout: Mapping[str, str] | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet and return a DataFrame that reads it back.

    The files are kept until the enclosing :func:`scratch_scope` ends, or else until Spark exits.
    ``layout`` holds Parquet writer options, such as :data:`COMPACT_WRITE_OPTIONS`.
    """
    spark = frame.sparkSession
    path = f"{(_scope.get() or _get_session_folder(spark)).path}/{uuid4().hex}"
    # Dictionary encoding would double the cost of writing these short-lived files.
    frame.write.option("parquet.enable.dictionary", False).options(
        **(layout or {})
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_partitioned(
    frame: DataFrame, columns: Sequence[str], max_partitions: int
) -> DataFrame:
    """Like :func:`stage`, but partitioned by ``columns`` to enable partition pruning.

    Instead of sorting, each task keeps a file open per partition; they split one file's buffer.
    """
    spark = frame.sparkSession
    path = f"{(_scope.get() or _get_session_folder(spark)).path}/{uuid4().hex}"
    writer = frame.write.partitionBy(*columns).option(
        "parquet.enable.dictionary", False
    )
    with preferring(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(max_partitions + 1)
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES // max_partitions).parquet(
            path
        )
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def stage_if_large(
    frame: DataFrame, layout: Mapping[str, str] | None = None
) -> DataFrame:
    """Stage a DataFrame that is read several times, unless it is cheaper to recompute."""
    return frame if is_small(frame) else stage(frame, layout)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Discard data staged in this context on exit, for jobs that persist results elsewhere."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()
