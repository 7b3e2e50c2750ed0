"""Generate a small synthetic transit network with edge cases and data quality issues.

IDs have low cardinality and times fall on whole and half minutes, so ties, duplicate keys and
boundary values are common. The ping log spans the daylight saving time (DST) fall-back transition.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random
from zoneinfo import ZoneInfo

from kerbwatch.rules import DEFAULT_RULES
from tests.support.rows import (
    ORIGIN_LON,
    make_stop_time,
    format_gtfs_time,
    make_feed_payload,
    frame,
    make_ping,
    offset_to_lat_lon,
    make_calendar_date,
    shape,
    stop,
    make_schedule_lines,
    trip,
)
from tests.support.wire import encode_feed_message

_ROUTES = ("1", "01", "a", "A", "é")
_DAYS = [datetime(2024, 11, day) for day in (2, 3, 4)]
# Minutes after 08:00: around the DST transition, bunched at rush hour, and across midnight.
_DEPARTURE_OFFSETS = (-425, -395, 0, 1, 30, 955, 965)
_STOP_COUNT = 9
_STOP_SPACING_M = 400.0

_EDGE_CASE_NUMBERS = (None, 0.0, math.nan, math.inf, -1.0, 95.0, -200.0)
_EDGE_CASE_TIMES = (
    None,
    "",
    " 8:05:00 ",
    "08:05:00",
    "8:60:00",
    "8:05",
    "100:00:00",
    "soon",
)
_EDGE_CASE_DELAYS = (-30.5, -30, -1, 5, 45, 120, 120.5)
# Synthetic, deliberately corrupted CSV fields.
_EDGE_CASE_CSV_FIELDS = (
    "",
    '""',
    " ",
    'a"b',
    '"a',
    '"a,""b"""',
    "x,y",
    "1e2",
    " +7 ",
    "NaN",
    "2147483648",
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    network = _generate_network(rng)
    pings = [row for day in _DAYS for row in _generate_pings(day, rng)]
    incoming = _generate_pings(_DAYS[-1] + timedelta(days=1), rng) + rng.sample(
        pings, 20
    )
    return network | {
        "pings": rng.shuffled(pings),
        "feed_frames": _generate_frames(incoming, rng),
        "feed_payloads": _payloads(
            rng.sample(pings, 10) + rng.sample(incoming, 20), rng
        ),
        "calendar_dates": _generate_calendar(),
        "schedule_lines": _generate_timetable_lines(_generate_network(rng), rng),
    }


class _EdgeCaseRandom(Random):
    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def shuffled(self, rows: Sequence) -> list:
        return self.sample(rows, len(rows))

    def with_gaps_and_repeats(self, rows: Iterable[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.mostly(1, (0, 2, 3), 0.12))]


def _iter_trips() -> Iterator[tuple[str, str, int]]:
    for route, departure in product(_ROUTES, _DEPARTURE_OFFSETS):
        yield f"{route}@{departure}", route, departure


def _generate_network(rng: _EdgeCaseRandom) -> dict[str, list[dict]]:
    routes = [
        {
            "route_id": r,
            "route_short_name": name,
            "route_long_name": f'To "{r}", via town',
        }
        | {"route_type": 3}
        for r, name in zip(
            ("", *_ROUTES[:-1]), ("none", "1", "1", None, "A"), strict=True
        )
    ]
    stops = [
        stop(f"S{n}", offset_to_lat_lon(n * _STOP_SPACING_M))
        for n in range(_STOP_COUNT - 1)
    ]
    stops += [
        stop("S2 twin", offset_to_lat_lon(2 * _STOP_SPACING_M)),
        stop("s3", offset_to_lat_lon(3 * _STOP_SPACING_M, 25)),
    ]
    stops += [
        stop(f"lost{n}", (lat, ORIGIN_LON)) for n, lat in enumerate(_EDGE_CASE_NUMBERS)
    ]

    trips, stop_times = [], []
    for trip_id, route, departure in _iter_trips():
        for _ in range(rng.mostly(1, (2,), 0.15)):
            trip_fields = {
                "shape_id": rng.mostly(
                    f"P{route}", (None, "missing", "dot", "north", "P1"), 0.3
                ),
                "direction_id": rng.mostly(0, (None, 1), 0.15),
            }
            service = rng.mostly("daily", ("sunday", "cancelled", "unknown"), 0.2)
            trips.append(
                trip(trip_id, route_id=route, service_id=service, **trip_fields)
            )
        for n in [*range(_STOP_COUNT), rng.randrange(_STOP_COUNT)]:
            scheduled = rng.mostly(
                format_gtfs_time(departure + 2 * n + rng.mostly(0, (-3, 0.5))),
                _EDGE_CASE_TIMES,
            )
            stop_fields = {
                "stop_id": rng.mostly(f"S{n}", (None, "s3", route)),
                "stop_sequence": n,
            }
            stop_times.append(
                make_stop_time(
                    scheduled, trip_id=trip_id, departure_time=scheduled, **stop_fields
                )
            )

    points = shape("dot", [offset_to_lat_lon(0)]) + shape(
        "north", [offset_to_lat_lon(0, 150), offset_to_lat_lon(90_000, 150)]
    )
    for route in _ROUTES:
        line = shape(
            f"P{route}",
            [offset_to_lat_lon(east, rng.gauss(0, 9)) for east in range(0, 3400, 80)],
        )
        invalid_points = [
            line[3] | {"shape_pt_lat": math.nan},
            line[7] | {"shape_pt_sequence": 6},
        ]
        points += rng.with_gaps_and_repeats(line + invalid_points)
    return {
        "routes": routes,
        "stops": stops,
        "trips": rng.with_gaps_and_repeats(trips),
        "stop_times": rng.shuffled(rng.with_gaps_and_repeats(stop_times)),
        "shape_points": rng.shuffled(points),
    }


def _generate_calendar() -> list[dict]:
    entries = [("daily", day, 1) for day in _DAYS * 2]
    entries += [
        ("sunday", _DAYS[1], 1),
        ("cancelled", _DAYS[2], 1),
        ("cancelled", _DAYS[2], 2),
    ]
    return [
        make_calendar_date(day.date(), service, exception_type)
        for service, day, exception_type in entries
    ]


def _generate_pings(day: datetime, rng: _EdgeCaseRandom) -> list[dict]:
    rows = []
    for trip_id, route, departure in rng.sample(list(_iter_trips()), 32):
        local_base = day.replace(hour=8, tzinfo=ZoneInfo(DEFAULT_RULES.zone), fold=1)
        start = (
            (local_base + timedelta(minutes=departure))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )
        vehicle = f"V{route}{departure % 2}"
        delay = rng.mostly(0, _EDGE_CASE_DELAYS, 0.1)
        reported_trip_id = rng.mostly(trip_id, ("extra",))
        # The 08:00 trips hit congestion at the same stop every day.
        jam_stop = 6 if departure == 0 else rng.mostly(None, (3, 5), 0.2)
        for n in range(_STOP_COUNT):
            # The final trips are still in progress when the log ends.
            if day == _DAYS[-1] and departure + 2 * n > _DEPARTURE_OFFSETS[-1]:
                break
            delay += rng.choice((-0.5, 0, 0, 0.5, 1))
            for seconds in (
                (0, 30) if n == jam_stop else rng.mostly((0,), ((0, 0), (0, 30)), 0.3)
            ):
                ping_delay = min(delay, 3) if departure > 900 else delay
                offset = timedelta(
                    minutes=2 * n + ping_delay, seconds=seconds + rng.mostly(0, (1e-6,))
                )
                lat, lon = offset_to_lat_lon(
                    n * _STOP_SPACING_M + seconds, rng.mostly(5, (60, 130, 9000), 0.1)
                )
                speed = rng.choice(
                    (0.0, 2.2) if n == jam_stop else (9.0, 10.0, 10.1, 12.0)
                )
                ping = make_ping(
                    start + offset,
                    (
                        rng.mostly(lat, _EDGE_CASE_NUMBERS, 0.03),
                        rng.mostly(lon, _EDGE_CASE_NUMBERS, 0.03),
                    ),
                    vehicle_id=rng.mostly(vehicle, ("", vehicle.lower(), " ")),
                    trip_id=rng.mostly(reported_trip_id, ("", " ", "ghost"), 0.04),
                    route_id=rng.mostly(route, ("", "ghost"), 0.04),
                    bearing=rng.mostly(90.0, _EDGE_CASE_NUMBERS),
                    speed=rng.mostly(speed, _EDGE_CASE_NUMBERS, 0.04),
                    current_stop_sequence=rng.mostly(n, (None, 2**31 - 1, -1, 4), 0.04),
                )
                rows.append(ping)
    return rng.with_gaps_and_repeats(rows)


def _generate_frames(pings: list[dict], rng: _EdgeCaseRandom) -> list[dict]:
    pings_by_fetch_time = defaultdict(list)
    for ping in pings:
        age = timedelta(seconds=rng.choice((-5, 10, 120, 120.5)))
        measured_at = rng.mostly(ping["fetch_time"] - age, (None,))
        pings_by_fetch_time[ping["fetch_time"]].append(
            ping | {"measured_at": measured_at}
        )
    frames = []
    for frame_id, (fetch_time, frame_pings) in enumerate(pings_by_fetch_time.items()):
        row = frame(frame_id, fetch_time, frame_pings, feed_id=rng.choice("FG"))
        empty_entities = [None, {"id": "alert"}, {"vehicle": {}}]
        row["entity"] = rng.mostly(
            row["entity"], (None, [], row["entity"] + empty_entities), 0.15
        )
        row["status_code"] = rng.mostly(200, (204, 500))
        hour_end = fetch_time.replace(minute=59, second=59, microsecond=0)
        row["received_time"] = hour_end + timedelta(hours=rng.mostly(0, (1, 96), 0.15))
        frames.append(row)
    return rng.shuffled(rng.with_gaps_and_repeats(frames))


def _payloads(pings: list[dict], rng: _EdgeCaseRandom) -> list[dict]:
    fetches = []
    for fetch_id, ping in enumerate(pings):
        message = encode_feed_message([ping] * rng.choice((1, 2)))
        payload = rng.mostly(message, (None, message[:-1]), 0.2)
        status = rng.mostly(200, (503,))
        fetches.append(
            make_feed_payload(fetch_id, ping["fetch_time"], payload, status_code=status)
        )
    return rng.with_gaps_and_repeats(fetches)


def _generate_timetable_lines(
    network: dict[str, list[dict]], rng: _EdgeCaseRandom
) -> list[dict]:
    def format_csv_fields(fields: Iterable, package_id: int) -> list[str]:
        texts = ("" if value is None else str(value) for value in fields)
        return [
            (
                '"' + text.replace('"', '""') + '"'
                if package_id == 2 or "," in text
                else text
            )
            for text in texts
        ]

    lines = make_schedule_lines("agency.txt", "agency_id", 'not "read"')
    lines += make_schedule_lines("stops.txt", '"stop_id', "orphan", package_id=3)
    for (name, rows), package_id in product(network.items(), (1, 2)):
        columns = rng.shuffled([*rows[0], "extra"])
        bom = "\N{BYTE ORDER MARK}" if package_id == 2 else ""
        csv_lines = [bom + ",".join(format_csv_fields(columns, package_id))]
        # Both packages list every route, so the loaded table has duplicate keys.
        for row in rows if name == "routes" else rows[package_id - 1 :: 2]:
            fields = format_csv_fields(map(row.get, columns), package_id)
            text = ",".join(
                rng.mostly(field, _EDGE_CASE_CSV_FIELDS, 0.02) for field in fields
            )
            csv_lines.append(rng.mostly(text, ("",), 0.02) + rng.choice(("", "\r")))
        file_name = "shapes.txt" if name == "shape_points" else f"{name}.txt"
        lines += make_schedule_lines(file_name, *csv_lines, package_id=package_id)
    return lines
