"""Partitioning schemes for stored tables. Each maps a row to its partition name as a string."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_FORMAT = "%Y%m%d%H"


def hour_partition(time_col: str) -> Column:
    """Partition by the UTC hour of a timestamp column, as yyyyMMddHH. Names sort in time order."""
    date = F.to_date(time_col)
    date_prefix = ((F.year(date) * 100 + F.month(date)) * 100 + F.day(date)).cast(
        "long"
    ) * 100
    return F.lpad((date_prefix + F.hour(time_col)).cast("string"), 10, "0")


def hour_partition_name(timestamp: datetime) -> str:
    """Return the :func:`hour_partition` name for a timestamp."""
    return timestamp.strftime(_HOUR_FORMAT).zfill(10)


def shift_hour_partition(name: str, hours: int) -> str:
    """Shift an :func:`hour_partition` name forward by ``hours``."""
    return hour_partition_name(
        datetime.strptime(name, _HOUR_FORMAT) + timedelta(hours=hours)
    )


def by_day(time_col: str) -> Column:
    """Partition by a date column, or by the UTC date of a timestamp column."""
    return F.to_date(time_col).cast("string")


def by_hash(key: str, num_buckets: int) -> Column:
    """Hash partition by a key column into ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string")
