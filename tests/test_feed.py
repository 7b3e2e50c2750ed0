"""Tests for decoding and flattening vehicle position feeds. All corrupt payloads are synthetic."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, strategies

from kerbwatch.functions import feed_protobuf, feed_wire
from kerbwatch.reports import ingestion
from tests.support.compare import values
from tests.support.rows import BASE_TIME, after, make_feed_payload, frame, make_ping
from tests.support.wire import encode_feed_message, encode_varint, encode_field

report_strategy = strategies.fixed_dictionaries(
    {},
    optional={
        **dict.fromkeys(("vehicle_id", "trip_id", "route_id"), strategies.text()),
        **dict.fromkeys(
            ("latitude", "longitude", "bearing", "speed"),
            strategies.floats(width=32, allow_nan=False),
        ),
        "current_stop_sequence": strategies.integers(0, 2**31 - 1),
    },
)


def read_reports(payload: bytes) -> list[dict] | None:
    """Decode reports with the pure-Python reader and assert that the compiled reader agrees."""
    python_reports = feed_wire.read_reports(payload)
    compiled_reports = feed_protobuf.get_fastest_reader()(payload)
    assert json.dumps(python_reports, sort_keys=True) == json.dumps(
        compiled_reports, sort_keys=True
    )
    return python_reports


def encode_vehicle_entity(vehicle: bytes) -> bytes:
    return encode_field(2, encode_field(4, vehicle))


@given(strategies.lists(report_strategy, max_size=4), strategies.booleans())
def test_reports_round_trip_in_any_field_order(reports, reverse_fields):
    assert read_reports(encode_feed_message(reports, reverse_fields)) == reports


@given(report_strategy)
def test_payload_truncated_mid_entity_returns_none(report):
    prefix = encode_feed_message([report])
    payload = encode_feed_message([report, report])
    assert all(
        read_reports(payload[:size]) is None
        for size in range(len(prefix) + 1, len(payload))
    )


@given(strategies.binary())
def test_decoder_does_not_raise_on_arbitrary_bytes(payload):
    assert isinstance(read_reports(encode_vehicle_entity(payload)), list | None)


def test_decoder_skips_unknown_fields_and_non_vehicle_entities():
    unknown_fields = (
        encode_field(5, 1730736000)
        + encode_field(7, "stop")
        + encode_varint(9 * 8 + 1)
        + bytes(8)
    )
    alert = encode_field(2, encode_field(5, encode_field(10, "detour")))
    payload = (
        alert
        + encode_vehicle_entity(unknown_fields + encode_field(3, 4))
        + encode_vehicle_entity(b"")
    )
    assert read_reports(payload) == [{"current_stop_sequence": 4}, {}]


@pytest.mark.parametrize("sequence", [2**31, -1])
def test_out_of_range_stop_sequence_decodes_as_null(sequence):
    assert read_reports(encode_vehicle_entity(encode_field(3, sequence))) == [
        {"current_stop_sequence": None}
    ]


def test_decoding_distinguishes_nan_from_null_and_deduplicates_fetches(spark, data):
    report = {
        "vehicle_id": "007",
        "latitude": 37.3,
        "longitude": 0.0,
        "speed": math.nan,
    }
    message = encode_feed_message([report, report])
    payloads = [make_feed_payload(1, BASE_TIME, message)] * 2
    payloads += [
        make_feed_payload(2, BASE_TIME, message, status_code=500),
        make_feed_payload(3, BASE_TIME, message[:-1]),
    ]

    rows = ingestion.decode_feed_payloads(spark, data(feed_payloads=payloads)).collect()

    expected = (1, BASE_TIME, "007", "", "", float(np.float32(37.3)), 0.0, None)
    assert [row[:8] for row in rows] == [expected, expected]
    assert all(
        math.isnan(row.speed) and row.current_stop_sequence is None for row in rows
    )


def test_flattening_deduplicates_frames_but_not_vehicles(spark, data):
    duplicate_frame = frame(1, BASE_TIME, [make_ping(), make_ping()])
    sparse_frame = frame(
        2, BASE_TIME, [], entity=[None, {"id": "alert"}, {"vehicle": {}}]
    )
    failed_frame = frame(3, BASE_TIME, [make_ping()], status_code=500)
    flattened = ingestion.flatten_feed(
        spark,
        data(
            feed_frames=[duplicate_frame, duplicate_frame, sparse_frame, failed_frame]
        ),
    )
    assert values(flattened, "frame_id", "vehicle_id", "speed") == [
        (1, "V", 10)
    ] * 2 + [(2, "", None)]


def test_frame_is_late_only_if_newer_frame_was_received_strictly_earlier(spark, data):
    frames = [
        frame(1, after(0), [], received_time=after(1)),
        frame(2, after(-5), [], received_time=after(1)),
        frame(3, after(hours=-48), [make_ping()], received_time=after(2)),
        frame(4, after(hours=-49), [], received_time=after(2), entity=None),
        frame(5, after(-5), [], received_time=after(2), feed_id="other"),
    ]
    late = ingestion.late_frames(spark, data(feed_frames=frames))
    assert values(late, "frame_id", "is_expired", "reports") == [
        (3, False, 1),
        (4, True, 0),
    ]
