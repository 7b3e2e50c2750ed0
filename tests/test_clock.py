"""Test GTFS time parsing, local dates and daylight saving time (DST) transitions."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbwatch.functions import clock
from kerbwatch.sources.partitioning import hour_partition, hour_partition_name
from tests.support.compare import collect_by_key

TIME_ZONE = "America/Los_Angeles"


def evaluate(spark: SparkSession, expression: Column, **columns):
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in columns.items()}
    )
    return df.select(expression).first()[0]


def at(iso_timestamp: str) -> Column:
    return clock.timestamp_literal(datetime.fromisoformat(iso_timestamp))


def test_time_strings_are_parsed_strictly(spark):
    valid = {"7:05:00": 25500, "07:05:00": 25500, " 0:00:01  ": 1, "25:10:00": 90600}
    invalid = [
        "",
        "7:05",
        "7:5:00",
        "7:60:00",
        "100:00:00",
        "-1:00:00",
        "7:05:00\n",
        "٧:05:00",
    ]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text string")
    seconds = collect_by_key(
        df.withColumn("seconds", clock.parse_clock_seconds("text")), "text", "seconds"
    )
    assert seconds == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("day", "hours", "expected"),
    [
        pytest.param("2024-01-02", 25.5, "2024-01-03 09:30", id="past midnight"),
        pytest.param("2024-07-01", 8, "2024-07-01 15:00", id="summer"),
        pytest.param(
            "2024-03-10", 1.5, "2024-03-10 09:30", id="before the skipped hour"
        ),
        pytest.param("2024-03-10", 2.5, "2024-03-10 10:30", id="in the skipped hour"),
        pytest.param("2024-03-10", 3, "2024-03-10 10:00", id="after the skipped hour"),
        pytest.param(
            "2024-11-03", 0.5, "2024-11-03 07:30", id="before the repeated hour"
        ),
        pytest.param(
            "2024-11-03", 1, "2024-11-03 09:00", id="start of the repeated hour"
        ),
        pytest.param(
            "2024-11-02", 25.5, "2024-11-03 09:30", id="repeated hour of the day before"
        ),
    ],
)
def test_scheduled_timestamp(spark, day, hours, expected):
    scheduled = clock.scheduled_timestamp(
        F.lit(date.fromisoformat(day)), "seconds", TIME_ZONE
    )
    assert evaluate(
        spark, scheduled, seconds=int(hours * 3600)
    ) == datetime.fromisoformat(expected)


@pytest.mark.parametrize(
    ("moment", "day", "hour"),
    [
        ("2024-01-02 07:59:59.999999", date(2024, 1, 1), 23),
        ("1969-12-31 07:59:59.5", date(1969, 12, 30), 23),
        ("2024-01-02 08:00:00", date(2024, 1, 2), 0),
        ("2024-11-03 08:30:00", date(2024, 11, 3), 1),
        ("2024-11-03 09:30:00", date(2024, 11, 3), 1),
    ],
)
def test_local_date_and_hour(spark, moment, day, hour):
    local = F.struct(
        clock.local_date(at(moment), TIME_ZONE), clock.local_hour(at(moment), TIME_ZONE)
    )
    assert tuple(evaluate(spark, local)) == (day, hour)


def test_utc_functions_ignore_session_time_zone_dst_gap(spark):
    gap_time = at("2024-03-10 02:30:00.000001")
    assert evaluate(spark, clock.truncate_utc("hour", gap_time)) == datetime(
        2024, 3, 10, 2
    )
    assert (
        evaluate(spark, clock.seconds_between(at("2024-03-10 01:30"), gap_time))
        == 3600.000001
    )
    assert evaluate(
        spark, hour_partition("time"), time=gap_time
    ) == hour_partition_name(datetime(2024, 3, 10, 2))
