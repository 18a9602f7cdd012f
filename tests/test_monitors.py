"""Test that streaming monitor results are unaffected by batch boundaries, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from docklens.functions.clock import utc_midnight
from docklens.functions.station import station_status
from docklens.operators.frames import cast_decimals_to_double, union_by_name
from docklens.schemas import (
    CAPTURED_HISTORY_SCHEMA,
    READINGS_SCHEMA,
    STORED_ROWS_SCHEMA,
)
from docklens.specs import render_sql_spec
from docklens.streaming import confirmation, stations, windows
from docklens.streaming.confirmation import (
    LoadConfirmationMonitor,
    build_confirmation_stream,
)
from docklens.streaming.monitor import Monitor
from tests.builders import (
    at,
    frame,
    write_stream_file,
    make_reading,
    make_snapshot,
    stored,
)
from tests.compare import (
    assert_rows_equal,
    spy_on_row_counts,
    data_files,
    rows,
    run_sql,
    read_table_rows,
    values,
)

MONITORS = {
    "stream_hourly_stats": windows.HourlyStatsMonitor,
    "stream_network_overview": windows.NetworkOverviewMonitor,
    "stream_quality_windows": windows.QualityMonitor,
    "stream_status_changes": stations.StatusChangeMonitor,
    "stream_empty_alerts": stations.EmptyStationMonitor,
    "stream_silent_stations": stations.SilenceMonitor,
    "stream_unusual_readings": stations.UnusualReadingMonitor,
}


def split_into_thirds(data_dir: str, table: str, sort_column: str) -> list[list[dict]]:
    records = sorted(read_table_rows(data_dir, table), key=lambda row: row[sort_column])
    return [
        records[len(records) * part // 3 : len(records) * (part + 1) // 3]
        for part in range(3)
    ]


def read_parquet_stream(spark, folder: Path, schema):
    folder.mkdir(exist_ok=True)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )


def fail_before_checkpoint(monitor: Monitor, stream_df) -> None:
    original_process = monitor.process

    def process_then_fail(batch_df):
        original_process(batch_df)
        raise OSError("lost")

    monitor.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="lost"):
        monitor.drain(stream_df)


def assert_matches_expected_result(spec_name: str, result_df, data_dir: str) -> None:
    expected = run_sql(data_dir, render_sql_spec(spec_name))
    assert expected.num_rows > 0
    assert_rows_equal(
        cast_decimals_to_double(result_df).select(*expected.column_names),
        rows(expected),
    )


def test_confirmation_is_independent_of_arrival_order(spark, awkward_dir, tmp_path):
    def create_monitor() -> Monitor:
        return LoadConfirmationMonitor(spark, str(tmp_path / "monitor"))

    received_dir = tmp_path / "received"
    loaded_dir = tmp_path / "loaded"
    stream_df = build_confirmation_stream(
        read_parquet_stream(spark, received_dir, READINGS_SCHEMA),
        read_parquet_stream(spark, loaded_dir, STORED_ROWS_SCHEMA),
    )
    first, second, third = split_into_thirds(
        awkward_dir, "station_readings", "arrival_no"
    )
    write_stream_file(received_dir, first, READINGS_SCHEMA)
    pending_df = create_monitor().drain(stream_df)
    assert values(pending_df, "not_stored") == values(pending_df, "readings")

    write_stream_file(
        loaded_dir,
        read_table_rows(awkward_dir, "station_snapshots"),
        STORED_ROWS_SCHEMA,
    )
    fail_before_checkpoint(create_monitor(), stream_df)
    write_stream_file(received_dir, second + third, READINGS_SCHEMA)
    assert_matches_expected_result(
        "stream_load_confirmation", create_monitor().drain(stream_df), awkward_dir
    )


def build_batch_with_stored_rows(spark, received: str, loaded: str):
    """Build a batch of readings and stored rows at one timestamp from one-letter station codes."""
    readings = [
        make_reading(ord(code), make_snapshot(code, at(0))) for code in received
    ]
    stored_rows = [stored(make_snapshot(code, at(0))) for code in loaded]
    return union_by_name(
        frame(spark, readings, READINGS_SCHEMA),
        frame(spark, stored_rows, STORED_ROWS_SCHEMA),
    )


def test_late_confirmation_does_not_rematch_confirmed_readings(
    spark, tmp_path, monkeypatch
):
    matched_codes = []
    original_outcome_changes = confirmation.outcome_changes

    def record_matches(readings_df, matches_df, deadline):
        matched_codes.append("".join(sorted(values(matches_df, "station_code"))))
        return original_outcome_changes(readings_df, matches_df, deadline)

    monkeypatch.setattr(confirmation, "outcome_changes", record_matches)
    monitor = LoadConfirmationMonitor(spark, str(tmp_path / "monitor"))
    monitor.process(build_batch_with_stored_rows(spark, received="abc", loaded="abd"))
    monitor.process(build_batch_with_stored_rows(spark, received="adef", loaded="bce"))
    assert matched_codes == ["ab", "cde"]
    assert_rows_equal(monitor.result(), [(at(0), 6, 5, 0, 1)])


@pytest.mark.parametrize("good_batches", [0, 1])
def test_rows_from_failed_confirmation_batch_are_counted_exactly_once(
    spark, tmp_path, good_batches
):
    def fail(_):
        raise OSError("lost")

    failing_monitor, monitor = (
        LoadConfirmationMonitor(spark, str(tmp_path / "monitor")) for _ in range(2)
    )
    for _ in range(good_batches):
        failing_monitor.process(
            build_batch_with_stored_rows(spark, received="a", loaded="b")
        )
    failing_monitor.totals.replace = fail
    with pytest.raises(OSError, match="lost"):
        failing_monitor.process(
            build_batch_with_stored_rows(spark, received="abc", loaded="ab")
        )
    for received, loaded in [("", ""), ("abc", "ab")]:
        monitor.process(build_batch_with_stored_rows(spark, received, loaded))
        assert_rows_equal(monitor.result(), [(at(0), 3, 2, 0, 1)])


@pytest.fixture
def empty_at(spark):
    def build_batch(*minutes: int, code: str = "1"):
        readings = [
            make_reading(100 + minute, make_snapshot(code, at(minute), 0))
            for minute in minutes
        ]
        return frame(spark, readings, READINGS_SCHEMA)

    return build_batch


def test_late_reading_merges_two_alerts_across_midnight(spark, tmp_path, empty_at):
    monitor = stations.EmptyStationMonitor(spark, str(tmp_path))
    monitor.process(empty_at(-90, -60, -30, 30, 60, 90))
    assert_rows_equal(
        monitor.result(), [("1", at(-90), at(-30), 3), ("1", at(30), at(90), 3)]
    )
    monitor.process(empty_at(0))
    assert_rows_equal(monitor.result(), [("1", at(-90), at(90), 7)])


def test_extending_multi_day_alert_does_not_rewrite_other_partitions(
    spark, tmp_path, empty_at
):
    monitor = stations.EmptyStationMonitor(spark, str(tmp_path))
    four_days = 4 * 24 * 60
    monitor.process(empty_at(*range(-four_days, 0, 30), 30, 60, 90))
    monitor.process(empty_at(0))
    monitor.process(empty_at(0, 30, 60, code="2"))
    files_before = data_files(tmp_path / "alerts")
    monitor.process(empty_at(120))
    changed_files = files_before ^ data_files(tmp_path / "alerts")
    assert {file.parent.name for file in changed_files} == {"date=2025-04-03"}
    assert_rows_equal(
        monitor.result(), [("1", at(-four_days), at(120), 197), ("2", at(0), at(60), 3)]
    )


def test_quality_monitor_fills_gaps_and_rewrites_only_affected_partitions(
    spark, tmp_path, empty_at
):
    monitor = windows.QualityMonitor(spark, str(tmp_path))
    day = 24 * 60
    for minute in [600, 600 + 2 * day, 600 - 2 * day]:
        monitor.process(empty_at(minute))
    files_before = data_files(tmp_path / "verdicts")
    monitor.process(empty_at(day))
    changed_files = files_before ^ data_files(tmp_path / "verdicts")
    assert {file.parent.name for file in changed_files} == {
        "date=2025-04-07",
        "date=2025-04-08",
    }
    nonempty_windows = {
        time - offset
        for time in [600, 600 + 2 * day, 600 - 2 * day, day]
        for offset in (0, 5)
    }
    expected = [
        (at(start), start in nonempty_windows)
        for start in range(min(nonempty_windows), max(nonempty_windows) + 1, 5)
    ]
    assert_rows_equal(monitor.result().select("window_start", "readings"), expected)


@pytest.mark.parametrize(
    ("kind", "module", "aggregation", "batches"),
    [
        (windows.HourlyStatsMonitor, windows, "hourly_stats", 20),
        (windows.NetworkOverviewMonitor, windows, "window_overview", 3),
        (windows.QualityMonitor, windows, "step_counts", 3),
        (stations.EmptyStationMonitor, stations, "empty_pieces", 3),
    ],
)
def test_aggregation_input_size_stays_constant_across_batches(
    spark, tmp_path, monkeypatch, empty_at, kind, module, aggregation, batches
):
    row_counts = spy_on_row_counts(monkeypatch, module, aggregation)
    monitor = kind(spark, str(tmp_path))
    for hour in range(batches):
        monitor.process(empty_at(60 * hour, 60 * hour + 1))
    assert row_counts == [2] * batches


def test_inactive_station_is_cleared_when_it_reports_again(spark, tmp_path):
    monitor = stations.SilenceMonitor(spark, str(tmp_path / "monitor"))
    stream_df = read_parquet_stream(spark, tmp_path / "readings", READINGS_SCHEMA)
    snapshots = [
        make_snapshot("quiet", at(0)),
        make_snapshot("just", at(1)),
        make_snapshot("", at(11)),
    ]
    write_stream_file(
        tmp_path / "readings",
        [make_reading(*entry) for entry in enumerate(snapshots)],
        READINGS_SCHEMA,
    )
    assert_rows_equal(monitor.drain(stream_df), [("quiet", at(0), 660.0, at(0))])

    late_reading = make_reading(9, make_snapshot("quiet", at(-60)), received_at=at(11))
    write_stream_file(tmp_path / "readings", [late_reading], READINGS_SCHEMA)
    assert monitor.drain(stream_df).isEmpty()
