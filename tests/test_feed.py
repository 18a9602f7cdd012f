"""Tests for parsing API pages into station fields. Malformed pages and records are synthetic."""

import json

from docklens.audits.deliveries import audit_feed_cycles
from docklens.ingest import feed
from docklens.schemas import PAGES_SCHEMA
from tests.builders import at, frame, page, record
from tests.compare import to_dicts, rows, values


def run_normalization(spark, *records):
    return feed.normalize_records(
        feed.explode_pages(frame(spark, [page(1, list(records))], PAGES_SCHEMA))
    )


def make_record_without(field_name: str) -> dict:
    return {name: value for name, value in record("1").items() if name != field_name}


def test_record_is_normalized_to_station_fields_with_cycle_timestamp(spark):
    assert to_dicts(run_normalization(spark, None, record("007", unused=[1]))) == [
        {
            "page_id": 1,
            "position": 1,
            "station_code": "007",
            "station_name": "Station 007",
            "bikes_available": 5,
            "mechanical_bikes": 3,
            "electric_bikes": 2,
            "docks_available": 15,
            "capacity": 20,
            "is_installed": True,
            "is_renting": True,
            "is_returning": True,
            "latitude": 44.25,
            "longitude": 1.5,
            "last_reported": "2025-04-07T01:59:00+02:00",
            "collected_at": at(0),
        }
    ]


def test_counts_are_parsed_leniently(spark):
    cases = [
        (None, 0),
        ("", 0),
        (8, 8),
        ("8", 8),
        (8.7, 8),
        ("8.7", 8),
        (-8.7, -8),
        (1e3, 1000),
    ]
    cases += [
        (invalid, None) for invalid in ["abc", "NaN", "8d", True, [8], {}, 2**31, 1e300]
    ]
    records = [record("1", raw_value) for raw_value, _ in cases] + [
        make_record_without("numbikesavailable")
    ]
    actual = values(run_normalization(spark, *records), "bikes_available")
    assert actual == [count for _, count in cases] + [0]


def test_flag_is_true_only_for_exact_oui(spark):
    records = [
        record("1", is_renting=flag)
        for flag in ["OUI", "NON", "oui", "OUI ", True, None]
    ]
    actual = values(
        run_normalization(spark, *records, make_record_without("is_renting")),
        "is_renting",
    )
    assert actual == [True] + [False] * 6


def test_missing_string_defaults_to_empty_and_null_is_preserved(spark):
    normalized_df = run_normalization(
        spark, make_record_without("name"), record("1", name=None, duedate=None)
    )
    assert values(normalized_df, "station_name") == ["", None]
    assert values(
        run_normalization(spark, make_record_without("duedate")), "last_reported"
    ) == [""]


def test_invalid_coordinates_do_not_affect_other_fields(spark):
    invalid_coords = [None, {}, "north", {"lat": 44}, {"lat": "north", "lon": 2.5}]
    normalized_df = run_normalization(
        spark, *[record("1", coordonnees_geo=coords) for coords in invalid_coords]
    )
    assert rows(normalized_df.select("latitude", "longitude")) == [
        *[(None, None)] * 3,
        (44.0, None),
        (None, 2.5),
    ]
    assert set(values(normalized_df, "last_reported")) == {"2025-04-07T01:59:00+02:00"}


def test_records_without_a_code_are_skipped_and_codes_are_not_trimmed(spark):
    records = [
        record(""),
        record(None),
        make_record_without("stationcode"),
        None,
        3,
        [record("inner")],
    ]
    normalized_df = run_normalization(
        spark, *records, record(" "), record("1"), record("1")
    )
    assert values(normalized_df, "station_code") == [" ", "1", "1"]


def test_double_encoded_json_is_not_parsed_as_record(spark):
    record_json = json.dumps(record("quoted"))
    for text in [record_json, f" {record_json}", f"\n{record_json}"]:
        records = [record("1", 8.7), text, None, record("2", name=record_json)]
        assert values(run_normalization(spark, *records), "station_code") == ["1", "2"]
    audit_df = audit_feed_cycles(frame(spark, [page(1, records)], PAGES_SCHEMA))
    assert rows(audit_df.select("records", "keyless_records", "stations")) == [
        (4, 2, 2)
    ]


def test_malformed_pages_produce_no_records(spark):
    valid_body = page(0, [record("1")])["body"]
    bodies = [
        None,
        "",
        "<html></html>",
        "{}",
        '{"results": 3}',
        valid_body[:-2],
        valid_body + "x",
        f"[{valid_body}]",
    ]
    bodies += [valid_body + '],"x":[1', '{}],"values":[' + valid_body]
    pages_df = frame(
        spark,
        [page(page_id, body) for page_id, body in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert values(feed.parse_page_results(pages_df), "results") == [None] * len(bodies)
    assert feed.pages_to_messages(pages_df).isEmpty()
