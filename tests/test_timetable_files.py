"""Tests for reading and parsing timetable text files. The malformed lines are synthetic."""

import csv
import io
from itertools import pairwise, product
from zipfile import ZipFile

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import timetable_text
from kerbwatch.sources.timetable_files import (
    IncompleteTimetableError,
    read_package_lines,
)
from tests.support.compare import collect_by_key, values
from tests.support.rows import input_table, make_schedule_lines


def parse(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return timetable_text.parse_lines(input_table(spark, "schedule_lines", lines))


def test_assigns_first_matching_rejection_reason(spark):
    expected_reasons = {
        "T,1": None,
        '"T"," +1 "\r': None,
        " ,-2147483648": None,
        "T": "bad_fields",
        "T,1,": "bad_fields",
        'T"x,1': "bad_fields",
        '"T" ,1': "bad_fields",
        '"T,1': "bad_fields",
        ",1.0": "bad_number",
        "T,2147483648": "bad_number",
        "T,1\r\r": "bad_number",
        '"",1': "missing_value",
        "T, ": "missing_value",
    }
    lines = make_schedule_lines(
        "stop_times.txt", "trip_id,stop_sequence", *expected_reasons, "", "\r"
    )
    assert values(parse(spark, lines), "line_no", "reason") == list(
        enumerate(expected_reasons.values(), 2)
    )


def test_coordinates_must_be_finite_decimals(spark):
    valid = ["1e1", "-.5", "7.", " "]
    invalid = ["NaN", "Infinity", "1e999", "1d", "0x10"]
    lines = make_schedule_lines(
        "stops.txt", "stop_id,stop_lat", *(f"S,{lat}" for lat in valid + invalid)
    )
    parsed_df = parse(spark, lines)
    assert values(timetable_text.get_accepted_rows(parsed_df, "stops"), "stop_lat") == [
        -0.5,
        7,
        10,
        None,
    ]
    assert values(timetable_text.rejected_lines(parsed_df), "reason") == [
        "bad_number"
    ] * len(invalid)


def test_parses_each_file_with_its_own_header(spark):
    lines = [
        *make_schedule_lines(
            "trips.txt", '\N{BYTE ORDER MARK}"trip_id",route_id\r', "007,R"
        ),
        *make_schedule_lines(
            "trips.txt", "stop_lat,route_id,trip_id,trip_id", "x, R,08,no", package_id=2
        ),
        *make_schedule_lines("trips.txt", "Trip_Id", "unnamed", package_id=3),
        *make_schedule_lines("trips.txt", "", "headless", package_id=4),
        *make_schedule_lines("Trips.txt", "trip_id", "ignored"),
    ]
    parsed_df = parse(spark, lines)
    trips_df = timetable_text.get_accepted_rows(parsed_df, "trips")
    assert sorted(trips_df.collect()) == [
        ("007", "R", None, None),
        ("08", " R", None, None),
    ]
    reasons_by_line = collect_by_key(
        timetable_text.rejected_lines(parsed_df), "line_text", "reason"
    )
    assert reasons_by_line == {"unnamed": "missing_value", "headless": "bad_fields"}


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_stop_names(spark, quoting):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('", é\\', repeat=length)
    ]
    stops = list(pairwise([*names, '",' * 20_000]))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("stop_id", "stop_name"), *stops])
    parsed_df = parse(
        spark, make_schedule_lines("stops.txt", *buffer.getvalue().split("\n"))
    )
    stops_df = timetable_text.get_accepted_rows(parsed_df, "stops")
    assert collect_by_key(stops_df, "stop_id", "stop_name") == dict(stops)


def test_zipped_and_unzipped_packages_yield_same_numbered_lines(spark, tmp_path):
    lines = [f"líne {n}\r" if n % 7 else "" for n in range(1, 601)]
    (tmp_path / "north").mkdir()
    (tmp_path / "north/stops.txt").write_bytes("\n".join(lines).encode())
    with ZipFile(tmp_path / "south.zip", "w") as archive:
        archive.writestr("stops.txt", "\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    lines_df = read_package_lines(session, [f"{tmp_path}/north", f"{tmp_path}/*.zip"])

    assert values(lines_df, "line_no", "line_text") == sorted(
        2 * list(enumerate(lines, 1))
    )
    assert lines_df.select("package_id", "file_name").distinct().count() == 2


def test_reads_each_zip_directory_as_separate_package(spark, tmp_path):
    with ZipFile(tmp_path / "nested.zip", "w") as archive:
        archive.writestr("gtfs/bus/stops.txt", "stop_id,stop_name\nB,Bay")
        archive.writestr("gtfs/tram/stops.txt", "stop_name,stop_id\nTop,T")
    parsed_df = timetable_text.parse_lines(
        read_package_lines(spark, [f"{tmp_path}/nested.zip"])
    )
    stops_df = timetable_text.get_accepted_rows(parsed_df, "stops")
    assert collect_by_key(stops_df, "stop_id", "stop_name") == {"B": "Bay", "T": "Top"}


def test_package_without_network_files_raises(spark, tmp_path):
    with ZipFile(tmp_path / "other.zip", "w") as archive:
        archive.writestr("agency.txt", "agency_id")
    with pytest.raises(IncompleteTimetableError):
        read_package_lines(spark, [f"{tmp_path}/other.zip"])
