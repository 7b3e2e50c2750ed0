"""Decode vehicle reports with the compiled protobuf parser, if it is installed."""

from collections.abc import Callable
from typing import Any

from kerbwatch.functions import feed_wire

Reader = Callable[[bytes | None], list[dict] | None]

# The subset of the GTFS-Realtime schema used by the ping log: field numbers and types for each
# message. The header and alert are only checked for well-formedness.
_MESSAGES = {
    "Feed": {"header": (1, "Unread"), "entity": (2, "Entity")},
    "Entity": {"vehicle": (4, "Report"), "alert": (5, "Unread")},
    "Report": {
        "trip": (1, "Trip"),
        "position": (2, "Position"),
        "current_stop_sequence": (3, "uint64"),
        "vehicle": (8, "Vehicle"),
    },
    "Trip": {"trip_id": (1, "bytes"), "route_id": (5, "bytes")},
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "bearing": (3, "float"),
        "speed": (5, "float"),
    },
    "Vehicle": {"vehicle_id": (1, "bytes")},
    "Unread": {},
}


def get_fastest_reader() -> Reader:
    """Return a protobuf reader, falling back to the equivalent :func:`feed_wire.read_reports`."""
    try:
        from google.protobuf.message import DecodeError
    except ImportError:
        return feed_wire.read_reports
    parse = _build_feed_class().FromString

    def read_reports(payload: bytes | None) -> list[dict] | None:
        if payload is None:
            return None
        try:
            return [
                _extract_values(e.vehicle)
                for e in parse(payload).entity
                if e.HasField("vehicle")
            ]
        except (DecodeError, UnicodeDecodeError):
            return None

    return read_reports


def _extract_values(report: Any) -> dict:
    values = {field.name: value for field, value in report.position.ListFields()}
    for field, raw in report.trip.ListFields() + report.vehicle.ListFields():
        values[field.name] = raw.decode()
    if report.HasField("current_stop_sequence"):
        sequence = report.current_stop_sequence
        values["current_stop_sequence"] = sequence if sequence < 2**31 else None
    return values


def _build_feed_class() -> Any:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    schema = descriptor_pb2.FileDescriptorProto(name="feed.proto")
    for name, fields in _MESSAGES.items():
        message = schema.message_type.add(name=name)
        for field, (number, kind) in fields.items():
            label = "LABEL_REPEATED" if field == "entity" else "LABEL_OPTIONAL"
            kwargs = (
                {"type_name": kind}
                if kind in _MESSAGES
                else {"type": f"TYPE_{kind.upper()}"}
            )
            message.field.add(name=field, number=number, label=label, **kwargs)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(schema)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Feed"))
