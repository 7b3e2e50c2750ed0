"""Explicit schemas for the input tables. Schema inference is never used.

IDs are strings to preserve case, spaces and leading zeros. Timestamps are in UTC.
"""

PINGS_SCHEMA = """
    fetch_time timestamp_ntz, vehicle_id string, trip_id string, route_id string,
    latitude double, longitude double, bearing double, speed double, current_stop_sequence int
"""

FEED_FRAMES_SCHEMA = """
    frame_id bigint, feed_id string, fetch_time timestamp_ntz, received_time timestamp_ntz,
    status_code int,
    entity array<struct<
        id: string,
        vehicle: struct<
            vehicle: struct<id: string>,
            trip: struct<trip_id: string, route_id: string>,
            position: struct<latitude: double, longitude: double, bearing: double, speed: double>,
            current_stop_sequence: int,
            measured_at: timestamp_ntz>>>
"""

FEED_PAYLOADS_SCHEMA = """
    fetch_id bigint, feed_id string, fetch_time timestamp_ntz, status_code int, payload binary
"""

ROUTES_SCHEMA = (
    "route_id string, route_short_name string, route_long_name string, route_type int"
)

STOPS_SCHEMA = "stop_id string, stop_name string, stop_lat double, stop_lon double"

TRIPS_SCHEMA = "trip_id string, route_id string, service_id string, shape_id string, direction_id int"

STOP_TIMES_SCHEMA = """
    trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int
"""

SHAPE_POINTS_SCHEMA = (
    "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double"
)

CALENDAR_DATES_SCHEMA = "service_id string, service_date date, exception_type int"

SCHEDULE_LINES_SCHEMA = (
    "package_id bigint, file_name string, line_no bigint, line_text string"
)

INPUT_SCHEMAS = {
    "pings": PINGS_SCHEMA,
    "feed_frames": FEED_FRAMES_SCHEMA,
    "feed_payloads": FEED_PAYLOADS_SCHEMA,
    "routes": ROUTES_SCHEMA,
    "stops": STOPS_SCHEMA,
    "trips": TRIPS_SCHEMA,
    "stop_times": STOP_TIMES_SCHEMA,
    "shape_points": SHAPE_POINTS_SCHEMA,
    "calendar_dates": CALENDAR_DATES_SCHEMA,
    "schedule_lines": SCHEDULE_LINES_SCHEMA,
}

PING_COLUMNS = tuple(field.split()[0] for field in PINGS_SCHEMA.split(","))
