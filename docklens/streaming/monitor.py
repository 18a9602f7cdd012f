"""Base class and shared helpers for the streaming monitors.

A monitor maintains a table from a stream of readings delivered in arrival order. Late readings are
accepted and duplicates are dropped with no time limit, so a watermark could never evict state.
State is therefore stored in date-partitioned tables. Each batch recomputes only the affected
windows or stations and overwrites only their date partitions. Batch processing is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from docklens.ingest.load import deduplicate_readings
from docklens.ingest.validation import filter_valid_readings
from docklens.operators.extent import measure_extent
from docklens.schemas import READINGS_SCHEMA, SNAPSHOT_KEY
from docklens.session import cached
from docklens.sources.files import Folder
from docklens.sources.logs import Stream, build_batch_writer
from docklens.sources.tables import DatedTable
from docklens.sources.touched import Touched
from docklens.streaming import runner


class Monitor(ABC):
    """Base class for monitors that store their tables and checkpoint under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)
        self.progress = (self.folder / "progress").path

    def drain(self, stream: Stream) -> DataFrame:
        """Process all available data, then stop and return the result."""
        runner.drain(self._writer(stream), self.progress)
        return self.result()

    def follow(
        self, stream: Stream, trigger_interval: timedelta = timedelta(minutes=1)
    ) -> StreamingQuery:
        """Start a query that keeps the result up to date until it is stopped."""
        return runner.follow(self._writer(stream), self.progress, trigger_interval)

    @abstractmethod
    def process(self, batch: DataFrame) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def _writer(self, stream: Stream) -> DataStreamWriter:
        return build_batch_writer(stream, self.process, self.progress)

    def _dated_table(
        self, name: str, schema: StructType, time_col: str, key_cols: list[str]
    ) -> DatedTable:
        return DatedTable(
            self.folder / name, schema, time=time_col, partition="date", key=key_cols
        )

    def _ledger(self, *fields: str) -> DatedTable:
        """Return a table for ``fields`` of the first valid reading per station and timestamp."""
        ledger_schema = StructType(
            [READINGS_SCHEMA[name] for name in ["arrival_no", *SNAPSHOT_KEY, *fields]]
        )
        return self._dated_table("ledger", ledger_schema, "collected_at", SNAPSHOT_KEY)


@contextmanager
def recorded(ledger: DatedTable, batch: DataFrame) -> Iterator[Touched]:
    """Append new valid readings to ``ledger``; yield all the batch's valid rows and their extent."""
    with cached(filter_valid_readings(batch).select(*ledger.schema.names)) as readings:
        extent = measure_extent(readings, "collected_at")
        ledger.append_new(deduplicate_readings(readings), extent)
        yield Touched(readings, extent)
