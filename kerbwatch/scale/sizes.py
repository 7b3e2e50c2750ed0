"""Per-task row limits and DataFrame size checks."""

from pyspark.sql import DataFrame, SparkSession

GROUP_LIMIT_SETTING = "spark.kerbwatch.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 500_000

_STORED_BYTES_PER_ROW = 24


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def is_small(df: DataFrame) -> bool:
    """Check whether all source files of ``df`` together fit in one task, without running a job."""
    return (
        _get_source_bytes(df)
        <= get_group_limit(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the source files of ``df`` are within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _get_source_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _get_source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame by ``keys`` so an expensive step does not run in one task."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *keys) if is_small(df) else df
