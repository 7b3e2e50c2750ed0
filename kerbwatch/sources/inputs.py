"""Read the input tables, as batches or as streams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.functions.clock import from_epoch_seconds
from kerbwatch.sources.schemas import INPUT_SCHEMAS

# Streams process a backlog in micro-batches of this size, so progress survives a restart.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or folders with the declared schema of the input table ``name``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(*paths)


def read_responses(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read downloaded GTFS-Realtime files into the ``feed_payloads`` schema.

    The parent folder name is the feed id. The fetch time is parsed from the file name, as UTC
    ``20241104T081500`` or ten-digit epoch seconds, so a copied archive yields identical rows. A
    file name without a timestamp fails the job.
    """
    file_name, feed_id = (
        F.element_at(F.split("path", "/"), index) for index in (-1, -2)
    )
    iso_str = F.concat(F.regexp_extract(file_name, "[0-9]{8}T[0-9]{6}", 0), F.lit("Z"))
    epoch_str = F.regexp_extract(file_name, "(?<![0-9])[0-9]{10}(?![0-9])", 0)
    epoch_seconds = F.coalesce(
        F.unix_seconds(F.try_to_timestamp(iso_str, F.lit("yyyyMMdd'T'HHmmssX"))),
        epoch_str.try_cast("long"),
        F.raise_error(F.concat(F.lit("No fetch time in the file name of "), "path")),
    )
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.select(
        F.xxhash64(feed_id, file_name).alias("fetch_id"),
        feed_id.alias("feed_id"),
        from_epoch_seconds(epoch_seconds).alias("fetch_time"),
        F.lit(200).alias("status_code"),
        F.col("content").alias("payload"),
    )


@dataclass(frozen=True)
class DataFolder:
    """A folder in which table ``name`` is the Parquet file or folder ``name.parquet``."""

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, [f"{self.path}/{name}.parquet"])

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # The file source requires a plain path to be a folder, but a glob can match a single file.
        glob = f"{self.path}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(glob)
