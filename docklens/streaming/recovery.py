"""Fault injection for verifying that a load resumed after a crash matches an uninterrupted one."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from docklens.sources.logs import Stream
from docklens.sources.tables import OverwriteTable
from docklens.sources.warehouse import Warehouse
from docklens.streaming.loader import Loader


class _FailingTable(OverwriteTable):
    """A drop-in table replacement whose writes fail after ``good_writes`` successful ones."""

    def __init__(self, table: OverwriteTable, good_writes: int):
        super().__init__(table.folder, table.schema)
        self.good_writes = good_writes
        self.has_failed = False

    def replace(self, df: DataFrame) -> None:
        if self.good_writes == 0:
            self.has_failed = True
            raise OSError(
                "Recovery drill: the write of the latest state fails on purpose"
            )
        self.good_writes -= 1
        super().replace(df)


def load_until_crash(
    warehouse: Warehouse, messages: Stream, successful_batches: int = 1
) -> bool:
    """Load ``successful_batches``, then fail the next between its history and latest-state writes.

    Returns whether the failure was triggered. A regular ``Loader`` can resume from that point.
    """
    failing_warehouse = Warehouse(warehouse.spark, warehouse.folder.path)
    failing_warehouse.latest = _FailingTable(warehouse.latest, successful_batches)
    try:
        Loader(failing_warehouse).drain(messages)
    except StreamingQueryException:
        if not failing_warehouse.latest.has_failed:
            raise
    return failing_warehouse.latest.has_failed


def create_crashed_warehouse(spark: SparkSession, messages: Stream) -> Warehouse:
    """Create a warehouse whose load crashed in its second (or only) batch of valid messages.

    If no message is valid, there is no write to fail and the load completes without crashing.
    """
    for successful_batches in (1, 0):
        warehouse = Warehouse.temporary(spark)
        if (
            load_until_crash(warehouse, messages, successful_batches)
            or not warehouse.history.dates()
        ):
            return warehouse
    raise RuntimeError("The recovery drill stored messages without crashing")
