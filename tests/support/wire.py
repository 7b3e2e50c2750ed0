"""Encode GTFS-Realtime messages for round-trip tests of the decoder."""

import struct
from collections.abc import Callable, Iterable
from typing import Any


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, value: int | float | str | bytes | None) -> bytes:
    """Encode a protobuf field, inferring its wire type from the value. None encodes as no bytes."""
    match value:
        case None:
            return b""
        case int():
            return encode_varint(field_number * 8) + encode_varint(value)
        case float():
            return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
        case str():
            return encode_field(field_number, value.encode())
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def encode_feed_message(pings: Iterable[dict], reverse_fields: bool = False) -> bytes:
    """Encode a message with a header and one entity per ping, optionally reversing field order."""

    def encode_message(fields: dict) -> bytes:
        return b"".join(
            encode_field(n, fields[n]) for n in sorted(fields, reverse=reverse_fields)
        )

    def encode_vehicle(get: Callable[[str], Any]) -> bytes:
        position = {
            1: get("latitude"),
            2: get("longitude"),
            3: get("bearing"),
            5: get("speed"),
        }
        return encode_message(
            {
                1: encode_message({1: get("trip_id"), 5: get("route_id")}),
                2: encode_message(position),
                3: get("current_stop_sequence"),
                8: encode_message({1: get("vehicle_id")}),
            }
        )

    entities = (
        encode_field(2, encode_message({1: "e", 4: encode_vehicle(ping.get)}))
        for ping in pings
    )
    return encode_field(1, encode_message({1: "2.0"})) + b"".join(entities)
