"""Read GTFS packages from disk into DataFrames with the ``schedule_lines`` schema."""

import io
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from zipfile import ZipFile
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbwatch.operators.timetable_text import NETWORK_FILES
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage
from kerbwatch.sources.schemas import SCHEDULE_LINES_SCHEMA

_LINES_PER_BATCH = 20_000


class IncompleteTimetableError(ValueError):
    """Raised when a timetable is missing too much data to replace the current network."""


def read_package_lines(spark: SparkSession, package_paths: Sequence[str]) -> DataFrame:
    """Read numbered lines from the ``.txt`` files in each package (a ``.zip`` file or a folder).

    Paths may be globs. ``package_id`` is a hash of a package's path. Each folder within a zip file
    is treated as a separate package.

    Raises:
        IncompleteTimetableError: None of the five network files was found.
    """
    archives = [path for path in package_paths if path.endswith(".zip")]
    folders = [path for path in package_paths if path not in archives]
    readers = ((_read_archives, archives), (_read_folders, folders))
    lines = reduce(
        DataFrame.unionByName, (read(spark, paths) for read, paths in readers if paths)
    )
    if lines.filter(F.col("file_name").isin(*NETWORK_FILES)).isEmpty():
        raise IncompleteTimetableError(
            f"No network file was found in {', '.join(package_paths)}."
        )
    return lines


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read numbered lines from folders. Large files are split into blocks and read in parallel.

    Lines are numbered within their block, then offset by the line count of the preceding blocks.
    """
    raw_lines = spark.read.text(folders, lineSep="\n", pathGlobFilter="*.txt")
    lines = stage(
        raw_lines.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        lines.groupBy("path", "block")
        .agg(F.min("position").alias("first_position"), F.count("*").alias("lines"))
        .withColumn("lines_before", F.zeroifnull(F.sum("lines").over(preceding_window)))
    )
    return join_null_safe(lines, block_offsets, ["path", "block"]).selectExpr(
        "xxhash64(regexp_replace(path, '/[^/]*$', '')) AS package_id",
        "substring_index(path, '/', -1) AS file_name",
        "lines_before + position - first_position + 1 AS line_no",
        "line_text",
    )


def _read_archives(spark: SparkSession, archives: list[str]) -> DataFrame:
    """Read numbered lines from zip files.

    Zip files are not splittable, so each is extracted by a single task. Spark limits each to 2 GB.
    """
    files = spark.read.format("binaryFile").load(archives)
    packages = files.select(F.xxhash64("path").alias("package_id"), "content")
    return stage(packages.mapInArrow(_unzip_batches, SCHEDULE_LINES_SCHEMA))


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in (row for batch in batches for row in batch.to_pylist()):
        lines = _iter_archive_lines(package["package_id"], package["content"])
        while chunk := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)


def _iter_archive_lines(package_id: int, content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as archive:
        for path in archive.namelist():
            folder, _, file_name = path.rpartition("/")
            if not file_name.endswith(".txt") or file_name.startswith("."):
                continue
            for line_no, line in enumerate(archive.open(path), 1):
                yield {
                    "package_id": package_id ^ crc32(folder.encode()),
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": line.removesuffix(b"\n").decode(errors="replace"),
                }
