"""Message topics backed by Kafka or by a folder of Parquet files with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklens.schemas import MESSAGE_POSITION_FIELDS, MESSAGES_SCHEMA
from docklens.sources.files import Folder
from docklens.sources.logs import Batching, OrderedLog, LogStream, Stream


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> Stream:
        """Stream messages from the reader's checkpoint, or from the earliest offset without one."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


def with_default_position(messages: DataFrame) -> DataFrame:
    """Default the message partition and index to 0 for logs that do not record them."""
    return messages.fillna(0, ["msg_index", "msg_partition"])


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic with exactly-once publishing.

    Pending messages are delivered in offset order, regardless of file layout.
    """

    path: str
    batching: Batching = Batching()

    def stream(self, spark: SparkSession) -> LogStream:
        Folder(spark, self.path).create()
        log = OrderedLog(self.path, MESSAGES_SCHEMA, "msg_offset")
        return LogStream(spark, (log,), self.batching).transform(with_default_position)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return with_default_position(
            spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Publishing is at-least-once; duplicates are dropped on load. ``options`` are passed to both
    the reader and the writer, e.g. for security settings.
    """

    servers: str
    name: str
    messages_per_batch: int = Batching.rows
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, tasks: int) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a hot partition into offset ranges so that tasks can decode it in parallel.
            "minPartitions": str(tasks),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.retries": "3",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def write_batch(batch: DataFrame, _batch_id: int) -> None:
            to_kafka_records(batch).write.format("kafka").options(
                **self.writer_options()
            ).save()

        return messages.writeStream.foreachBatch(write_batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.lit(0).alias("msg_index"),
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert a batch of messages to Kafka records.

    Brokers only preserve order per producer, so each key is sent from a single task.
    """
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions(*MESSAGE_POSITION_FIELDS)
        .select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    )
