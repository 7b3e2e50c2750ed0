"""Column expressions for UTC timestamps, local times and timetable times.

Timestamps are ``timestamp_ntz`` values in UTC. Many Spark date functions would interpret them in
the session time zone. These helpers use epoch seconds instead, which is faster and independent of
the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.columns import as_column

# H:MM:SS or HH:MM:SS. Hours can exceed 23 for trips that continue after midnight.
CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"

_EPOCH = datetime(1970, 1, 1)
_SECONDS = {"minute": 60, "hour": 3600, "day": 86_400}


def timestamp_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat() if value else None).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole epoch seconds to a UTC timestamp."""
    return timestamp_literal(_EPOCH) + seconds.cast("interval second")


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _micros_between(timestamp_literal(_EPOCH), ts)


def truncate_utc(unit: str, ts: Column | str) -> Column:
    """Truncate ``ts`` to the UTC ``minute``, ``hour`` or ``day``."""
    unit_seconds = _SECONDS[unit]
    return from_epoch_seconds(
        time_bucket(ts, timedelta(seconds=unit_seconds)) * unit_seconds
    )


def time_bucket(ts: Column | str, bucket_size: timedelta) -> Column:
    """Return the time bucket index, which lets a range join run as an equi-join."""
    return F.floor(_epoch_seconds(ts) / bucket_size.total_seconds())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return _micros_between(start, end) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return _micros_between(start, end) / 60e6


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the local date of a UTC timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(ts, zone) / _SECONDS["day"]).cast("int")
    )


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the local hour (0 to 23) of a UTC timestamp in ``zone``."""
    return (
        F.pmod(_local_epoch_seconds(ts, zone), _SECONDS["day"]) / _SECONDS["hour"]
    ).cast("int")


def parse_clock_seconds(text: Column | str) -> Column:
    """Parse a time string into seconds since the start of the service day; null if invalid."""
    trimmed = F.trim(text)
    hours = F.substring_index(trimmed, ":", 1).try_cast("int")
    minutes = F.substring(trimmed, -5, 2).try_cast("int")
    seconds = F.substring(trimmed, -2, 2).try_cast("int")
    return F.when(trimmed.rlike(CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


def scheduled_timestamp(date: Column | str, seconds_col: str, zone: str) -> Column:
    """Convert the local time ``date`` plus ``seconds_col`` in ``zone`` to a UTC timestamp.

    Ambiguous or nonexistent times at a DST transition resolve to standard time. Spark picks the
    earlier of two ambiguous times, so a second candidate is computed with the UTC offset of one
    hour later, and the later candidate is used.
    """
    candidates = (
        _local_to_epoch_seconds(date, F.col(seconds_col) + shift, zone) - shift
        for shift in (0, _SECONDS["hour"])
    )
    return from_epoch_seconds(F.greatest(*candidates))


def gtfs_timestamp(date: Column | str, seconds_col: str, zone: str) -> Column:
    """Return the UTC timestamp ``seconds_col`` after "noon minus 12 hours" on a service date.

    This follows the GTFS definition. It differs from :func:`scheduled_timestamp` only across a DST
    transition, where a trip in progress neither gains nor loses an hour.
    """
    noon = _SECONDS["day"] // 2
    return from_epoch_seconds(
        _local_to_epoch_seconds(date, F.lit(noon), zone) - noon + F.col(seconds_col)
    )


def _local_to_epoch_seconds(date: Column | str, seconds: Column, zone: str) -> Column:
    local_seconds = F.unix_date(date).cast("long") * _SECONDS["day"] + seconds
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone))


def _epoch_seconds(ts: Column | str) -> Column:
    """Return epoch seconds, rounded down. The faster built-in rounds pre-epoch times up."""
    is_pre_epoch = as_column(ts) < timestamp_literal(_EPOCH)
    return F.when(is_pre_epoch, F.floor(epoch_micros(ts) / 1e6)).otherwise(
        F.unix_timestamp(ts)
    )


def _local_epoch_seconds(ts: Column | str, zone: str) -> Column:
    """Return epoch seconds shifted by the UTC offset of ``zone`` at ``ts``."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(_epoch_seconds(ts)), zone)
    )


def _micros_between(start: Column | str, end: Column | str) -> Column:
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))
