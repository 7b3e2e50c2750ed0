"""Helpers for running Arrow batch UDFs on DataFrames and broadcasting models and small tables."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import slices_by_weight
from kerbwatch.session import preferring

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 15 << 18

BROADCAST_LIMIT_SETTING = "spark.kerbwatch.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 160 << 20

Built = TypeVar("Built")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_slices(*columns: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``limit`` bytes of text. A single text is never split."""
    return slices_by_weight(
        sum(pc.binary_length(texts).to_numpy() for texts in columns), limit
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    The default batch is 10,000 rows, and both the JVM and Python hold several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def reading_in_small_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small buffers for Parquet scans, unless the session overrides the settings.

    By default the reader decodes thousands of texts into one array. Vectored I/O also leaves each
    reader thread with an off-heap buffer as large as all the text in a row group.
    """
    with (
        preferring(spark, "spark.sql.parquet.columnarReaderBatchSize", "64"),
        preferring(spark, "parquet.hadoop.vectored.io.enabled", "false"),
    ):
        yield


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF, in size-limited batches."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(*columns):
                yield func(*(column[row_slice] for column in columns))
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(*text_cols)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any with the same name.

    The struct is evaluated once per row. With a plain projection, the optimiser would duplicate the
    expression in every downstream filter on one of its fields.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*(f"`{name}`" for name in other_cols), fields)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast a factory and return a getter that caches its result once per Python worker."""
    factory_broadcast = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(build)}
    )

    def get_or_build() -> Built:
        cache = factory_broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_build


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width columns if it is small enough.

    This avoids shuffling the texts on the other side of the join. Each row is estimated at twice
    its size plus its hash table entry.
    """
    estimated_bytes = df.count() * (64 + 32 * len(df.columns))
    return (
        F.broadcast(df)
        if estimated_bytes <= get_broadcast_limit(df.sparkSession)
        else df
    )


def repartition_and_sort(
    df: DataFrame, keys: list[str], *sort_cols: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys``, then sort each partition by ``keys`` and ``sort_cols``.

    The partition count is explicit because adaptive execution would size tasks by bytes alone.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        shuffle_partitions, spark.sparkContext.defaultParallelism, min_tasks
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys, *sort_cols)
