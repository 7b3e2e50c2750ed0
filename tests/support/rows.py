"""Build small input tables from dicts, with defaults so tests specify only relevant values."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatch.functions.geo import METRES_PER_DEGREE
from kerbwatch.sources.schemas import INPUT_SCHEMAS

# 08:00 on a Monday in Los Angeles, expressed in UTC.
BASE_TIME = datetime(2024, 11, 4, 16)
ORIGIN_LAT = 37.3
ORIGIN_LON = -121.9


def after(minutes: float = 0, **more: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(minutes=minutes, **more)


def format_gtfs_time(minutes: float) -> str:
    """Format an offset in minutes from 08:00 as a GTFS time string."""
    hours, seconds = divmod(round((480 + minutes) * 60), 3600)
    return f"{hours}:{seconds // 60:02}:{seconds % 60:02}"


def offset_to_lat_lon(east_m: float, north_m: float = 0.0) -> tuple[float, float]:
    """Convert an offset in metres from the test origin to latitude and longitude."""
    east_scale = METRES_PER_DEGREE * math.cos(math.radians(ORIGIN_LAT))
    return ORIGIN_LAT + north_m / METRES_PER_DEGREE, ORIGIN_LON + east_m / east_scale


def make_ping(
    fetch_time: datetime = BASE_TIME, at: tuple = (ORIGIN_LAT, ORIGIN_LON), **values
) -> dict:
    defaults = {
        "fetch_time": fetch_time,
        "vehicle_id": "V",
        "trip_id": "T",
        "route_id": "R",
        "latitude": at[0],
        "longitude": at[1],
        "bearing": 90.0,
        "speed": 10.0,
        "current_stop_sequence": 2,
    }
    return defaults | values


def make_stop_time(arrival_time: str | None = "8:00:00", **values) -> dict:
    defaults = {
        "trip_id": "T",
        "arrival_time": arrival_time,
        "stop_id": "S",
        "stop_sequence": 2,
    }
    return defaults | values


def trip(trip_id: str = "T", **values) -> dict:
    defaults = {
        "route_id": "R",
        "service_id": "daily",
        "shape_id": "P",
        "direction_id": 0,
    }
    return {"trip_id": trip_id} | defaults | values


def make_calendar_date(
    day: date, service_id: str = "daily", exception_type: int = 1
) -> dict:
    return {
        "service_id": service_id,
        "service_date": day,
        "exception_type": exception_type,
    }


def stop(stop_id: str, at: tuple) -> dict:
    return {
        "stop_id": stop_id,
        "stop_name": f"{stop_id} St",
        "stop_lat": at[0],
        "stop_lon": at[1],
    }


def shape(shape_id: str, positions: Iterable[tuple]) -> list[dict]:
    return [
        {
            "shape_id": shape_id,
            "shape_pt_sequence": n,
            "shape_pt_lat": lat,
            "shape_pt_lon": lon,
        }
        for n, (lat, lon) in enumerate(positions)
    ]


def entity(ping: dict) -> dict:
    """Convert a ping to a feed frame entity."""
    vehicle = {
        "vehicle": {"id": ping["vehicle_id"] or None},
        "trip": {name: ping[name] or None for name in ("trip_id", "route_id")},
        "position": {
            name: ping[name] for name in ("latitude", "longitude", "bearing", "speed")
        },
        "current_stop_sequence": ping["current_stop_sequence"],
        "measured_at": ping.get("measured_at"),
    }
    return {"id": "e", "vehicle": vehicle}


def frame(frame_id: int, fetch_time: datetime, pings: Iterable[dict], **values) -> dict:
    defaults = {
        "frame_id": frame_id,
        "feed_id": "F",
        "fetch_time": fetch_time,
        "received_time": fetch_time,
        "status_code": 200,
        "entity": [entity(ping) for ping in pings],
    }
    return defaults | values


def make_feed_payload(
    fetch_id: int, fetch_time: datetime, payload: bytes | None, **values
) -> dict:
    defaults = {
        "fetch_id": fetch_id,
        "feed_id": "F",
        "fetch_time": fetch_time,
        "status_code": 200,
    }
    return defaults | {"payload": payload} | values


def make_schedule_lines(file_name: str, *lines: str, package_id: int = 1) -> list[dict]:
    return [
        {
            "package_id": package_id,
            "file_name": file_name,
            "line_no": n,
            "line_text": line,
        }
        for n, line in enumerate(lines, 1)
    ]


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _arrow_schema(name))


def input_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def append_table_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically append a Parquet file to a table, so Spark never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
