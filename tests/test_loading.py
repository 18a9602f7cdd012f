"""Tests for publishing and loading: first-write-wins history, latest-state upserts and recovery."""

from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from docklens.ingest.load import LoadCounts, load_message_batch
from docklens.schemas import (
    CAPTURED_STATE_SCHEMA,
    MESSAGES_SCHEMA,
    PAGES_SCHEMA,
    READINGS_SCHEMA,
)
from docklens.sources.capture import Capture
from docklens.sources.logs import Batching, build_batch_writer
from docklens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from docklens.sources.warehouse import Warehouse
from docklens.streaming import runner
from docklens.streaming.publisher import (
    landed_pages,
    publish_pending_pages,
    start_publisher,
)
from docklens.streaming.recovery import create_crashed_warehouse
from tests.builders import (
    at,
    make_message_batch,
    frame,
    write_stream_file,
    make_message,
    page,
    record,
    make_snapshot,
)
from tests.compare import assert_rows_equal, rows, read_table_rows, values

# The malformed payloads are synthetic test data.
FIRST_BATCH = [
    make_snapshot("a", at(10), 1),
    make_snapshot("a", at(10), 2),
    b"{bad",
    make_snapshot("b", at(10), 3),
]
SECOND_BATCH = [
    make_snapshot("a", at(10), 4) | {"collected_at": "2025-04-07T02:10:00+02:00"},
    make_snapshot("a", at(days=-400), 5),
    None,
    make_snapshot("b", at(11), 6, station_name=None),
]


def write_topic_batch(topic_dir, payloads, start_offset=0) -> FolderTopic:
    write_stream_file(
        topic_dir,
        [make_message(*entry) for entry in enumerate(payloads, start_offset)],
        MESSAGES_SCHEMA,
    )
    return FolderTopic(str(topic_dir), Batching(rows=4))


def assert_both_batches_loaded(warehouse: Warehouse) -> None:
    assert sorted(values(warehouse.history.read(), "bikes_available")) == [1, 3, 5, 6]
    latest_df = warehouse.latest.read().select(
        "station_code", "station_name", "bikes_available"
    )
    assert_rows_equal(latest_df, [("a", "Station a", 1), ("b", None, 6)])
    quarantine_df = warehouse.quarantine.read().select(
        "msg_offset", "msg_value", "reject_reason"
    )
    assert_rows_equal(
        quarantine_df, [(2, b"{bad", "malformed"), (12, None, "malformed")]
    )
    assert warehouse.freshness.stale_dates() == [at(days=-400).date(), at(0).date()]


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    write_topic_batch(tmp_path / "topic", FIRST_BATCH)
    return write_topic_batch(tmp_path / "topic", SECOND_BATCH, 10)


def test_task_retries_are_not_double_counted(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    messages_df = (
        make_message_batch(spark, FIRST_BATCH)
        .union(make_message_batch(spark, SECOND_BATCH, 10))
        .coalesce(2)
    )
    counts = load_message_batch(
        warehouse, messages_df.mapInArrow(fail_first_attempt, MESSAGES_SCHEMA)
    )
    assert counts == LoadCounts(accepted=6, rejected=2, appended=4)
    assert_both_batches_loaded(warehouse)


def test_warehouse_closed_label_is_configurable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), closed_label="fermee")
    closed_snapshot = make_snapshot("1", at(0), is_renting=False, is_returning=False)
    load_message_batch(warehouse, make_message_batch(spark, [closed_snapshot]))
    for table in [warehouse.history, warehouse.latest]:
        assert values(table.read(), "station_status") == ["fermee"]


def test_publisher_resumes_without_losing_or_duplicating_messages(spark, tmp_path):
    landing_dir = tmp_path / "pages"
    checkpoint_dir = str(tmp_path / "progress")
    topic = FolderTopic(str(tmp_path / "topic"))
    write_stream_file(
        landing_dir,
        [page(1, [record("é"), record("")]), page(2, "<html>")],
        PAGES_SCHEMA,
    )
    publish_pending_pages(landed_pages(spark, str(landing_dir)), topic, checkpoint_dir)
    write_stream_file(landing_dir, [page(3, [None, record("é")])], PAGES_SCHEMA)
    query = start_publisher(
        landed_pages(spark, str(landing_dir)), topic, checkpoint_dir, timedelta(0)
    )
    query.processAllAvailable()
    query.stop()
    published_df = topic.read(spark).select("msg_offset", "msg_index", "msg_key")
    assert_rows_equal(published_df, [(1, 0, "é".encode()), (3, 1, "é".encode())])


def collect_batch_offsets(
    stream, checkpoint_dir, fail_at: int | None = None
) -> list[list[int]]:
    batches = []

    def process_batch(batch_df) -> None:
        if len(batches) == fail_at:
            raise OSError("lost")
        batches.append(sorted(values(batch_df, "msg_offset")))

    runner.drain(
        build_batch_writer(stream, process_batch, str(checkpoint_dir)),
        str(checkpoint_dir),
    )
    return batches


def test_captured_log_is_replayed_in_order(spark, awkward_dir, tmp_path):
    stream = Capture(spark, awkward_dir, Batching(at_least=4)).message_stream()
    batches = collect_batch_offsets(stream, tmp_path)
    assert len(batches) == 4
    offsets = [
        row["msg_offset"] for row in read_table_rows(awkward_dir, "station_messages")
    ]
    assert sum(batches, []) == sorted(offsets)


def test_batches_stay_bounded_within_a_file_and_resume_after_a_failure(spark, tmp_path):
    topic_dir = tmp_path / "odd name é%20"
    write_topic_batch(topic_dir, [b""] * 70, 30)
    write_topic_batch(topic_dir, [b""] * 30)
    stream = FolderTopic(str(topic_dir), Batching(rows=5)).stream(spark)
    with pytest.raises(StreamingQueryException, match="lost"):
        collect_batch_offsets(stream, tmp_path / "progress", fail_at=2)
    expected = [list(range(start, start + 5)) for start in range(10, 100, 5)]
    assert collect_batch_offsets(stream, tmp_path / "progress") == expected

    max_batch_bytes = sum(file.stat().st_size for file in topic_dir.iterdir()) // 3 + 1
    byte_limited_stream = FolderTopic(
        str(topic_dir), Batching(stored_bytes=max_batch_bytes)
    ).stream(spark)
    assert list(
        map(len, collect_batch_offsets(byte_limited_stream, tmp_path / "again"))
    ) == [34, 33, 33]


def test_crash_simulation_works_with_single_message(spark, tmp_path):
    stream = write_topic_batch(tmp_path / "topic", FIRST_BATCH[:1]).stream(spark)
    crashed_warehouse = create_crashed_warehouse(spark, stream)
    assert (
        crashed_warehouse.history.read().count(),
        crashed_warehouse.latest.read().count(),
    ) == (1, 0)


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092", "stations", 5_000, {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.reader_options(tasks=16) == common_options | {
        "subscribe": "stations",
        "startingOffsets": "earliest",
        "minPartitions": "16",
        "maxOffsetsPerTrigger": "5000",
    }
    producer_options = {
        "topic": "stations",
        "kafka.acks": "all",
        "kafka.compression.type": "gzip",
    }
    assert topic.writer_options().items() >= (common_options | producer_options).items()


def test_kafka_records_preserve_per_key_order(spark):
    messages = [
        make_message(offset, bytes([offset]), msg_key=bytes([offset % 3]))
        for offset in range(30)
    ]
    records_df = to_kafka_records(frame(spark, reversed(messages), MESSAGES_SCHEMA))
    for key in range(3):
        key_offsets = [
            value[0]
            for record_key, value in rows(records_df)
            if record_key == bytes([key])
        ]
        assert key_offsets == list(range(key, 30, 3))

    metadata_columns = {
        "offset": F.lit(7).cast("long"),
        "partition": F.lit(2),
        "timestamp": F.lit(at(0)),
    }
    received_df = from_kafka_records(records_df.withColumns(metadata_columns))
    assert received_df.schema.simpleString() == MESSAGES_SCHEMA.simpleString()
