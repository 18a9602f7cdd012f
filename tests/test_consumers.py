"""Tests for multiple consumers of a topic whose offsets overlap across partitions."""

import pytest
from pyspark.errors import StreamingQueryException

from docklens.ingest import validation
from docklens.schemas import MESSAGES_SCHEMA, READINGS_SCHEMA
from docklens.sources.logs import Batching, build_batch_writer
from docklens.sources.topics import FolderTopic
from docklens.streaming import runner
from docklens.streaming.consumers import Consumers
from docklens.streaming.publisher import publish_readings
from tests.builders import (
    at,
    frame,
    history,
    write_stream_file,
    make_message,
    make_reading,
    make_snapshot,
)
from tests.compare import assert_rows_equal, rows


def test_partitions_by_last_key_byte_with_per_partition_offsets(spark, tmp_path):
    codes_by_arrival = {10: "a", 11: "b", 12: "", 13: None, 15: "é"}
    readings = [
        make_reading(arrival_no, make_snapshot(code, at(0)))
        for arrival_no, code in codes_by_arrival.items()
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_readings(frame(spark, readings * 2, READINGS_SCHEMA), topic, partitions=4)
    assert_rows_equal(
        topic.read(spark).select("msg_key", "msg_partition", "msg_offset"),
        [(b"a", 1, 0), (b"b", 2, 0), (b"\xc3\xa9", 1, 5)],
    )


def test_batches_respect_size_limit_with_overlapping_offsets(spark, tmp_path):
    positions = [(offset, partition) for offset in range(5) for partition in range(4)]
    messages = [
        make_message(offset, None, msg_partition=partition)
        for offset, partition in positions
    ]
    write_stream_file(tmp_path / "topic", messages, MESSAGES_SCHEMA)
    stream = FolderTopic(str(tmp_path / "topic"), Batching(rows=10)).stream(spark)
    batches = []
    checkpoint_dir = str(tmp_path / "progress")

    def collect_batch(batch_df):
        batches.append(rows(batch_df.select("msg_offset", "msg_partition")))

    runner.drain(
        build_batch_writer(stream, collect_batch, checkpoint_dir), checkpoint_dir
    )
    assert max(map(len, batches)) <= 10
    assert_rows_equal([position for batch in batches for position in batch], positions)


def test_consumers_resume_independently_and_store_events_exactly_once(
    spark, warehouse, tmp_path
):
    def fail_write(_):
        raise OSError("lost")

    def make_partition_messages(station_code: str, partition_id: int) -> list[dict]:
        payloads = [
            make_snapshot(station_code, at(0)),
            make_snapshot(station_code, at(1), capacity=-1),
            make_snapshot(station_code, at(2), 19, is_installed=False),
        ]
        return [
            make_message(*entry, msg_partition=partition_id)
            for entry in enumerate(payloads)
        ]

    topic = FolderTopic(str(tmp_path / "topic"))
    write_stream_file(
        tmp_path / "topic",
        make_partition_messages("a", 1) + make_partition_messages("b", 2)[:1],
        MESSAGES_SCHEMA,
    )
    failing_consumers = Consumers(warehouse)
    baseline_snapshots = [
        make_snapshot("b", at(minute, days=-2)) for minute in range(10)
    ]
    failing_consumers.unusual.learn(history(spark, baseline_snapshots), before=at(0))
    failing_consumers.changes.live.replace = fail_write
    with pytest.raises(StreamingQueryException, match="lost"):
        failing_consumers.drain(topic)
    assert warehouse.history.read().count() == 3

    write_stream_file(
        tmp_path / "topic", make_partition_messages("b", 2)[1:], MESSAGES_SCHEMA
    )
    consumers = Consumers(warehouse)
    consumers.drain(topic)
    assert (consumers.loader.counts.accepted, consumers.loader.counts.rejected) == (
        1,
        1,
    )
    assert_rows_equal(
        consumers.by_key(topic.read(spark)),
        [("a", 1, 1, 2, at(2), 1, 2, 0, None), ("b", 2, 1, 2, at(2), 1, 2, 1, 2)],
    )


def test_consumers_at_same_offset_decode_each_message_once(
    warehouse, tmp_path, monkeypatch
):
    decoded_counts = []
    original_unpack = validation.unpack

    def spy_unpack(batch_df):
        decoded_counts.append(batch_df.count())
        return original_unpack(batch_df)

    monkeypatch.setattr(validation, "unpack", spy_unpack)
    payloads = [
        make_snapshot("a", at(minute), is_installed=minute % 2 == 0)
        for minute in range(4)
    ]
    write_stream_file(
        tmp_path / "topic",
        [make_message(*entry) for entry in enumerate(payloads)],
        MESSAGES_SCHEMA,
    )
    topic = FolderTopic(str(tmp_path / "topic"), Batching(at_least=2))
    consumers = Consumers(warehouse)
    consumers.drain(topic)
    assert decoded_counts == [2, 2]
    assert_rows_equal(
        consumers.by_key(topic.read(warehouse.spark)),
        [("a", 0, 0, 4, at(3), 3, 3, 0, None)],
    )
