"""Publish landed API pages to a topic as one keyed message per station record."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docklens.ingest.feed import pages_to_messages
from docklens.ingest.messages import encode
from docklens.operators.sizing import task_count
from docklens.schemas import MESSAGES_SCHEMA, PAGES_SCHEMA
from docklens.session import WRITE_SETTINGS, scoped_settings
from docklens.sources.logs import Batching, OrderedLog, LogStream
from docklens.sources.topics import FolderTopic, Topic
from docklens.streaming import runner

# Keep row groups small: they cannot be split across tasks, and messages are expensive to decode.
_ROW_GROUP_BYTES = 2 << 20


def landed_pages(
    spark: SparkSession, path: str, batch_config: Batching = Batching()
) -> DataFrame:
    """Stream pages from a collector's Parquet landing directory, in batches of whole files."""
    return LogStream(
        spark, (OrderedLog(path, PAGES_SCHEMA, "page_id"),), batch_config
    ).unordered()


def publish_pending_pages(pages: DataFrame, topic: Topic, checkpoint_path: str) -> None:
    """Publish the pages that landed since the last run with this ``checkpoint_path``."""
    runner.drain(topic.writer(pages_to_messages(pages)), checkpoint_path)


def start_publisher(
    pages: DataFrame,
    topic: Topic,
    checkpoint_path: str,
    trigger_interval: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Publish pages as they land, until the returned query is stopped."""
    return runner.follow(
        topic.writer(pages_to_messages(pages)), checkpoint_path, trigger_interval
    )


def publish_readings(readings: DataFrame, topic: FolderTopic, partitions: int) -> None:
    """Populate a new topic with the readings that have a station code, dropping redeliveries.

    Messages are partitioned by the last byte of the key. Offsets preserve the order and gaps of the
    arrival numbers and start at 0 in every partition. Each file covers a bounded range of arrivals,
    so a consumer's batch opens few files, and uses small row groups, so all cores can decode it.
    """
    last_byte = F.conv(F.hex(F.substring("msg_key", -1, 1)), 16, 10).cast("int")
    partition = (last_byte % partitions).alias("msg_partition")
    partition_starts = (
        encode(readings).groupBy(partition).agg(F.min("arrival_no").alias("start"))
    )
    num_files = task_count(readings.sparkSession, readings.count())
    messages = (
        encode(readings.repartitionByRange(num_files, "arrival_no").distinct())
        .select("*", partition)
        .join(F.broadcast(partition_starts), "msg_partition")
        .withColumns(
            {"msg_offset": F.col("arrival_no") - F.col("start"), "msg_index": F.lit(0)}
        )
        .select(*MESSAGES_SCHEMA.names)
    )
    with scoped_settings(readings.sparkSession, WRITE_SETTINGS):
        sorted_messages = messages.sortWithinPartitions("msg_partition", "msg_offset")
        sorted_messages.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            topic.path
        )
