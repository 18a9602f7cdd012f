"""Tests for message encoding, decoding and validation. Malformed messages are synthetic."""

import json

from docklens.ingest import queries
from docklens.ingest.validation import (
    as_readings,
    validate_messages,
    filter_valid_readings,
)
from docklens.schemas import MESSAGES_SCHEMA
from tests.builders import (
    at,
    make_message_batch,
    encode,
    frame,
    make_message,
    make_snapshot,
)
from tests.compare import rows, values

VALID_SNAPSHOT = make_snapshot("1", at(0))

REJECTION_CASES = [
    (None, "malformed"),
    (b"", "malformed"),
    (b"null", "malformed"),
    (b"{bad", "malformed"),
    (b"[" + encode(VALID_SNAPSHOT) + b"]", "malformed"),
    (encode(VALID_SNAPSHOT) + b" {}", "malformed"),
    (encode(VALID_SNAPSHOT) + b",null]}", "malformed"),
    (encode(VALID_SNAPSHOT) + b"]}", "malformed"),
    (encode(VALID_SNAPSHOT) + b'],"x":[1', "malformed"),
    (encode(VALID_SNAPSHOT) + b',{}],"x":[1', "malformed"),
    (b'{"a":1}],"values":[' + encode(VALID_SNAPSHOT), "malformed"),
    (encode(VALID_SNAPSHOT).replace(b'"', b"'"), "malformed"),
    (encode(VALID_SNAPSHOT).replace(b"Station", b"\xe9"), "malformed"),
    (VALID_SNAPSHOT | {"station_code": 1}, "malformed"),
    (VALID_SNAPSHOT | {"station_name": {}}, "malformed"),
    (VALID_SNAPSHOT | {"capacity": "20"}, "malformed"),
    (VALID_SNAPSHOT | {"capacity": ""}, "malformed"),
    (VALID_SNAPSHOT | {"capacity": 20.5}, "malformed"),
    (VALID_SNAPSHOT | {"capacity": 2**31}, "malformed"),
    (VALID_SNAPSHOT | {"is_renting": "true"}, "malformed"),
    (VALID_SNAPSHOT | {"latitude": "NaN"}, "malformed"),
    (VALID_SNAPSHOT | {"collected_at": 1_744_000_000}, "malformed"),
    ({}, "missing_station_code"),
    (VALID_SNAPSHOT | {"station_code": "", "capacity": -1}, "missing_station_code"),
    (VALID_SNAPSHOT | {"capacity": -1, "is_renting": None}, "negative_capacity"),
    (VALID_SNAPSHOT | {"is_renting": None, "electric_bikes": -1}, "missing_required"),
    (VALID_SNAPSHOT | {"collected_at": None}, "missing_required"),
    (
        VALID_SNAPSHOT | {"docks_available": 32_768, "station_name": "x" * 201},
        "count_out_of_range",
    ),
    (VALID_SNAPSHOT | {"station_code": "x" * 11, "collected_at": ""}, "too_long"),
    (
        VALID_SNAPSHOT | {"collected_at": "10:00:00", "bikes_available": 200},
        "bad_timestamp",
    ),
    (VALID_SNAPSHOT | {"last_reported": "2025"}, "bad_timestamp"),
    (VALID_SNAPSHOT | {"bikes_available": 200}, "occupancy_overflow"),
    (VALID_SNAPSHOT | {"bikes_available": 199}, None),
    (VALID_SNAPSHOT | {"bikes_available": 32_767, "capacity": 0}, None),
    (VALID_SNAPSHOT | {"station_code": "🚲" * 10, "station_name": "🚲" * 200}, None),
    (
        VALID_SNAPSHOT | {"last_reported": "", "station_name": None, "latitude": 44},
        None,
    ),
    (VALID_SNAPSHOT | {"fault": "x", "values": [1], "more": {"station_code": 1}}, None),
    (b" \n" + encode(VALID_SNAPSHOT) + b"\t", None),
]


def test_reject_reason_is_first_failed_rule(spark):
    payloads = [payload for payload, _ in REJECTION_CASES]
    reject_reasons = values(
        validate_messages(make_message_batch(spark, payloads)), "reject_reason"
    )
    assert list(zip(payloads, reject_reasons, strict=True)) == REJECTION_CASES


def test_monitors_accept_same_messages_as_loader(spark):
    readings_df = as_readings(
        make_message_batch(spark, [payload for payload, _ in REJECTION_CASES])
    )
    assert filter_valid_readings(readings_df).count() == sum(
        reason is None for _, reason in REJECTION_CASES
    )
    assert values(readings_df, "arrival_no") == sorted(
        set(values(readings_df, "arrival_no"))
    )


def test_same_offset_in_different_partitions_gets_distinct_arrival_numbers(spark):
    messages = [
        make_message(offset, VALID_SNAPSHOT, msg_partition=partition)
        for offset in (7, 8)
        for partition in (0, 1, 999)
    ]
    arrival_numbers = values(
        as_readings(frame(spark, messages, MESSAGES_SCHEMA)), "arrival_no"
    )
    assert arrival_numbers == sorted(set(arrival_numbers))
