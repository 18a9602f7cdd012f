"""Reader for a capture: a directory of Parquet tables exported from a running system.

The predefined queries in every package take such a directory as input. Its logs can be read as
tables, or replayed as streams to backfill or test the streaming jobs. A warehouse directory can
be used in place of a capture that contains only the history and the latest state.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docklens import schemas
from docklens.functions.clock import is_at_or_after
from docklens.sources.files import Folder
from docklens.sources.logs import Batching, OrderedLog, LogStream, to_stream_path
from docklens.sources.topics import with_default_position
from docklens.sources.warehouse import Warehouse

# Default reference time ("now") for the predefined queries.
CAPTURED_AT = datetime(2025, 4, 7, 9, 30, tzinfo=UTC)

# Bounds on the input size per task when reading a captured log.
_MIN_TASK_BYTES = 128 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024


class Capture:
    """The tables of a capture, each stored as a file or directory named ``<name>.parquet``.

    Logs are replayed in log order, in batches configured by ``batch_config``.
    """

    def __init__(
        self, spark: SparkSession, path: str, batch_config: Batching = Batching()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.batching = batch_config

    def snapshots(self, start: datetime | None = None) -> DataFrame:
        """Read the history, optionally from ``start`` onward. Warehouse reads prune partitions."""
        if warehouse := self.as_warehouse():
            df = (
                warehouse.history.read_since(start)
                if start
                else warehouse.history.read()
            )
            return df.select(*schemas.CAPTURED_HISTORY_SCHEMA.names)
        df = self._read("station_snapshots", schemas.CAPTURED_HISTORY_SCHEMA)
        return df.filter(is_at_or_after("collected_at", start)) if start else df

    def snapshots_path(self) -> str:
        return self._table("station_snapshots").path

    def state(self) -> DataFrame:
        if warehouse := self.as_warehouse():
            return warehouse.latest.read().select(*schemas.CAPTURED_STATE_SCHEMA.names)
        return self._read("station_state", schemas.CAPTURED_STATE_SCHEMA)

    def readings(self) -> DataFrame:
        return self._read("station_readings", schemas.READINGS_SCHEMA)

    def messages(self) -> DataFrame:
        messages = self._read("station_messages", schemas.MESSAGES_SCHEMA)
        return with_default_position(self._for_parsing("station_messages", messages))

    def pages(self) -> DataFrame:
        return self._for_parsing(
            "feed_pages", self._read("feed_pages", schemas.PAGES_SCHEMA)
        )

    def cycle_runs(self) -> DataFrame:
        return self._read("cycle_runs", schemas.CYCLE_RUNS_SCHEMA)

    def page_stream(self) -> DataFrame:
        """Read the pages as an unordered file stream, since each page has its own ordering key."""
        pages = self._replay("feed_pages", schemas.PAGES_SCHEMA, "page_id").unordered()
        return self._for_parsing("feed_pages", pages)

    def message_stream(self) -> LogStream:
        stream = self._replay("station_messages", schemas.MESSAGES_SCHEMA, "msg_offset")
        repartitioned = stream.transform(partial(self._for_parsing, "station_messages"))
        return repartitioned.transform(with_default_position)

    def reading_stream(self) -> LogStream:
        return self._replay("station_readings", schemas.READINGS_SCHEMA, "arrival_no")

    def snapshot_stream(self) -> LogStream:
        """Stream the keys and load times of the stored snapshots, ordered by load time."""
        return self._replay(
            "station_snapshots", schemas.STORED_ROWS_SCHEMA, "inserted_at"
        )

    def as_warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder.path)
        return warehouse if warehouse.history.folder.exists() else None

    def _table(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._table(name).path)

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _for_parsing(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a small JSON log for parallel parsing. Large logs have enough partitions.

        JSON compresses so well that a log can fit in one row group and still be slow to parse.
        """
        size_bytes = self._table(name).size()
        num_partitions = min(self._cores, size_bytes // _MIN_TASK_BYTES)
        is_small = size_bytes <= self._cores * _MAX_TASK_BYTES
        return df.repartition(num_partitions) if is_small and num_partitions > 1 else df

    def _replay(self, name: str, schema: StructType, order_col: str) -> LogStream:
        log = OrderedLog(to_stream_path(self._table(name).path), schema, order_col)
        return LogStream(self.spark, (log,), self.batching)
