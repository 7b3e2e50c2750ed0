"""Decode vehicle reports from a GTFS-Realtime message in protobuf wire format.

Spark's ``from_protobuf`` needs an extra JAR and a compiled descriptor. The ping log stores only
eight fields, so they are decoded directly.
"""

import struct
from collections.abc import Iterator

_VARINT, _FIXED64, _BYTES, _GROUP_START, _GROUP_END, _FIXED32 = range(6)
_INT_MAX = 2**31 - 1

# Field numbers from the public GTFS-Realtime schema. A dict is a nested message; a tuple holds
# a value's wire type and its target ping column.
_FEED_HEADER, _FEED_ENTITY = 1, 2
_ENTITY_VEHICLE, _ENTITY_ALERT = 4, 5
_VEHICLE_POSITION = {
    1: {1: (_BYTES, "trip_id"), 5: (_BYTES, "route_id")},
    2: {
        1: (_FIXED32, "latitude"),
        2: (_FIXED32, "longitude"),
        3: (_FIXED32, "bearing"),
        5: (_FIXED32, "speed"),
    },
    3: (_VARINT, "current_stop_sequence"),
    8: {1: (_BYTES, "vehicle_id")},
}

_READERS = {
    _BYTES: bytes.decode,
    _FIXED32: lambda raw: struct.unpack("<f", raw)[0],
    _VARINT: lambda value: value if value <= _INT_MAX else None,
}


def read_reports(payload: bytes | None) -> list[dict] | None:
    """Return each vehicle report's populated fields, or None for a missing or malformed payload."""
    if payload is None:
        return None
    reports = []
    try:
        for entity in _read_submessages(payload, _FEED_ENTITY, checked=_FEED_HEADER):
            # Protobuf merges multiple occurrences of a message; later values take precedence.
            if parts := _read_submessages(
                entity, _ENTITY_VEHICLE, checked=_ENTITY_ALERT
            ):
                reports.append(
                    dict(v for p in parts for v in _decode_values(p, _VEHICLE_POSITION))
                )
    except ValueError:
        return None
    return reports


def _read_submessages(message: bytes, target_field: int, checked: int) -> list[bytes]:
    """Return the submessages in ``target_field``. Those in field ``checked`` are only validated."""
    submessages = []
    for field_number, wire_type, raw in _iter_fields(message):
        if (field_number, wire_type) == (target_field, _BYTES):
            submessages.append(raw)
        elif (field_number, wire_type) == (checked, _BYTES):
            list(_iter_fields(raw))
    return submessages


def _decode_values(message: bytes, schema: dict) -> Iterator[tuple[str, object]]:
    for field_number, wire_type, raw in _iter_fields(message):
        field_spec = schema.get(field_number)
        if isinstance(field_spec, dict):
            if wire_type == _BYTES:
                yield from _decode_values(raw, field_spec)
        elif field_spec and field_spec[0] == wire_type:
            yield field_spec[1], _READERS[wire_type](raw)


def _iter_fields(message: bytes) -> Iterator[tuple[int, int, int | bytes]]:
    """Yield the number, wire type and raw value of each field, skipping deprecated groups."""
    offset, open_groups = 0, []
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if not 0 < field_number < 2**29 or wire_type > _FIXED32:
            raise ValueError("invalid tag")
        if wire_type == _GROUP_START:
            open_groups.append(field_number)
        elif wire_type == _GROUP_END:
            if not open_groups or open_groups.pop() != field_number:
                raise ValueError("end of a group that is not open")
        else:
            raw, offset = _read_raw_value(message, offset, wire_type)
            if not open_groups:
                yield field_number, wire_type, raw
    if open_groups:
        raise ValueError("cut inside a group")


def _read_raw_value(
    message: bytes, offset: int, wire_type: int
) -> tuple[int | bytes, int]:
    if wire_type == _VARINT:
        return _read_varint(message, offset)
    if wire_type == _BYTES:
        length, offset = _read_varint(message, offset)
    else:
        length = 8 if wire_type == _FIXED64 else 4
    if offset + length > len(message):
        raise ValueError("cut inside a value")
    return message[offset : offset + length], offset + length


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    # Fast path: nearly all tags and lengths fit in one byte.
    if offset < len(message) and message[offset] < 0x80:
        return message[offset], offset + 1
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("unterminated number")
