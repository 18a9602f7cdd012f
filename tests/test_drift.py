"""Tests for the feed's schema drift audit, with hand-computed expected results."""

from docklens.audits.drift import detect_schema_drift
from docklens.schemas import PAGES_SCHEMA
from tests.builders import at, frame, page
from tests.compare import assert_rows_equal


def test_type_shares_are_compared_with_previous_non_empty_cycle(spark):
    pages = [
        page(1, [{"n": 8}, {"n": "8"}], at(0)),
        page(2, [None, 7, '{"n": 1}', [{"n": 1}]], at(1)),
        page(3, [{"n": 8.5}, {"N": None}], at(2)),
        page(4, [{"n": "x"}], at(days=1)),
        page(5, [{"n": "x"}], at(days=1)),
    ]
    assert_rows_equal(
        detect_schema_drift(frame(spark, pages, PAGES_SCHEMA)).drop("subfield"),
        [
            (at(0), "n", "number", 1, 0.5, None, True),
            (at(0), "n", "string", 1, 0.5, None, True),
            (at(0), "N", "absent", 2, 1.0, None, True),
            (at(2), "n", "number", 1, 0.5, 0.5, False),
            (at(2), "n", "absent", 1, 0.5, 0.0, True),
            (at(2), "N", "null", 1, 0.5, 0.0, True),
            (at(2), "N", "absent", 1, 0.5, 1.0, False),
            (at(days=1), "n", "string", 2, 1.0, 0.0, False),
            (at(days=1), "N", "absent", 2, 1.0, 0.5, False),
        ],
    )


def test_last_duplicate_key_wins_and_path_depth_is_limited_to_two(spark):
    record_json = '{"a": {"lost": 1}, "a": [{"b": 1}], "g": {"x": 1, "x": true, "y": {"deep": 1}}}'
    # Synthetic bodies that are not a single JSON object with a results array.
    malformed_bodies = [
        None,
        "<html>",
        '{"results": [{"z": 1}]} 1',
        '{"results": {"z": {"z": 1}}}',
    ]
    bodies = [f'{{"results": [{record_json}]}}', *malformed_bodies]
    drift_df = detect_schema_drift(
        frame(spark, [page(*entry) for entry in enumerate(bodies)], PAGES_SCHEMA)
    )
    assert_rows_equal(
        drift_df.select("field", "subfield", "json_type", "records"),
        [
            ("a", None, "array", 1),
            ("g", None, "object", 1),
            ("g", "x", "boolean", 1),
            ("g", "y", "object", 1),
        ],
    )
