"""Tests for analyses and audits on small inputs with hand-computed expected results."""

import pytest

from docklens.analytics import flows, shortages, timeline
from docklens.audits import deliveries
from docklens.audits.history import collection_gaps
from docklens.schemas import READINGS_SCHEMA
from tests.builders import at, frame, history, make_reading, make_snapshot
from tests.compare import assert_rows_equal


def series(station_code: str, bikes_by_minute: dict[int, int]) -> list[dict]:
    return [
        make_snapshot(station_code, at(minute), bikes)
        for minute, bikes in bikes_by_minute.items()
    ]


def test_shortage_episode_spans_midnight_but_splits_on_long_gap(spark):
    snapshots_df = history(spark, series("1", {-20: 0, 10: 0, 41: 0, 71: 20, 102: 5}))
    assert_rows_equal(
        shortages.shortage_episodes(snapshots_df),
        [
            ("1", "empty", at(-20), at(10), 2, None),
            ("1", "empty", at(41), at(41), 1, at(71)),
            ("1", "saturated", at(71), at(71), 1, None),
        ],
    )


def test_snapshot_duration_is_split_at_midnight_and_capped_at_30_minutes(spark):
    snapshots_df = history(spark, series("1", {-5: 0, 10: 20, 5_000: 7}))
    assert_rows_equal(
        shortages.time_weighted_availability(snapshots_df),
        [
            ("1", at(days=-1), 300.0, 300.0, 0.0, 0.0, 0.0),
            ("1", at(0), 2_400.0, 600.0, 1_800.0, 0.0, 15.0),
        ],
    )


def test_resample_forward_fills_only_short_gaps(spark):
    resampled_df = timeline.resample(
        history(spark, series("1", {0: 3, 61: 4}) + series("2", {1: 9}))
    )
    assert_rows_equal(
        resampled_df.select("slot_at", "bikes_available"),
        [(at(0), 3), (at(15), 3), (at(30), 3), (at(45), None), (at(60), None)],
    )


def test_collection_gap_counts_only_overlapping_outages(spark):
    sparse_snapshots = series("silent", {0: 1, 1_000: 1})
    dense_snapshots = series(
        "other", dict.fromkeys([-50, 30, 120, *range(140, 961, 20), 1_080], 1)
    )
    assert_rows_equal(
        collection_gaps(history(spark, sparse_snapshots + dense_snapshots)),
        [
            ("silent", at(0), at(1_000), 60_000.0, (90 + 40) * 60.0),
            ("other", at(960), at(1_080), 7_200.0, (40 + 80) * 60.0),
        ],
    )


def test_bikes_at_non_reporting_station_are_not_counted_as_in_use(spark):
    snapshots_df = history(
        spark, series("busy", {0: 10, 60: 4}) + series("silent", {0: 20})
    )
    assert_rows_equal(
        flows.bikes_in_circulation(snapshots_df),
        [(at(0), 2, 30.0, 0.0), (at(60), 1, 4.0, 6.0)],
    )


def test_missing_hour_between_equal_counts_adds_no_bikes_in_use(spark):
    snapshots_with_gap = series("gapped", {0: 20, 120: 20, 180: 0})
    constant_snapshots = series("constant", dict.fromkeys([0, 60, 120, 180], 5))
    result_df = flows.bikes_in_circulation(
        history(spark, snapshots_with_gap + constant_snapshots)
    )
    assert_rows_equal(
        result_df.select("hour_bucket", "bikes_in_use"),
        [(at(0), 0.0), (at(60), 0.0), (at(120), 0.0), (at(180), 20.0)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_resend_conflicts_only_when_content_differs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(deliveries, "BROADCAST_ROWS", broadcast_rows)
    original = make_snapshot("1", at(0))
    unchanged = make_snapshot("2", at(0))
    payloads = [
        original,
        unchanged,
        original,
        unchanged,
        original | {"latitude": None, "capacity": 21},
    ]
    readings_df = frame(
        spark,
        [make_reading(*entry) for entry in enumerate(payloads)] * 2,
        READINGS_SCHEMA,
    )
    assert_rows_equal(
        deliveries.conflicting_resends(readings_df),
        [("1", at(0), 3, 2, 0, 4, "capacity,latitude")],
    )
