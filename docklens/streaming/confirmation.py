"""Reconciliation of two streams to confirm that received readings reach the history table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.functions.clock import MINUTE, hour_start, micros, micros_between
from docklens.operators.extent import Extent, measure_extent
from docklens.operators.frames import union_by_name, total
from docklens.schemas import TIMESTAMP, LONG, SNAPSHOT_KEY, STORED_ROWS_SCHEMA, schema
from docklens.session import run_concurrently
from docklens.sources.logs import Stream, union_streams
from docklens.sources.tables import DatedTable, OverwriteTable
from docklens.streaming.monitor import Monitor, recorded

_OUTCOMES = ["stored_in_time", "stored_late", "not_stored"]
_TIMESTAMP_COLUMNS = ["received_at", "inserted_at"]
_EPOCH_FILE = "_turn"

CONFIRMATIONS_SCHEMA = schema(
    received_hour=TIMESTAMP, readings=LONG, **dict.fromkeys(_OUTCOMES, LONG)
)


def build_confirmation_stream(readings: Stream, stored_rows: Stream) -> Stream:
    """Union readings and stored rows into the monitor's input; each side advances independently."""
    return union_streams(
        readings, stored_rows.transform(lambda rows: rows[STORED_ROWS_SCHEMA.names])
    )


def outcome_changes(
    readings: DataFrame, matches: DataFrame, deadline: timedelta
) -> DataFrame:
    """Compute the outcome count deltas per received hour from new readings and new matches.

    A reading counts as not stored until a match reclassifies it as stored in time or late.
    """
    hour = hour_start("received_at").alias("received_hour")
    delay = micros_between("received_at", "inserted_at")
    return union_by_name(
        readings.groupBy(hour).agg(F.count("*").alias("not_stored")),
        matches.groupBy(hour).agg(
            F.count_if(delay <= micros(deadline)).alias("stored_in_time"),
            F.count_if(delay > micros(deadline)).alias("stored_late"),
            (-F.count_distinct(*SNAPSHOT_KEY)).alias("not_stored"),
        ),
    )


class LoadConfirmationMonitor(Monitor):
    """Tracks how many readings were stored in time, late or not at all, per received hour.

    Either side of the join may arrive first, with unbounded delay. Both are persisted by collection
    date, and each batch looks up only its new keys on the other side. Rows are tagged with their
    epoch (``turn``), the version of the totals that was current on arrival. The next version counts
    all rows of that epoch, including any from a failed attempt, so each is counted exactly once.
    """

    def __init__(
        self, spark: SparkSession, location: str, deadline: timedelta = 5 * MINUTE
    ):
        super().__init__(spark, location)
        self.deadline = deadline
        self.ledger = self._side("ledger", self._ledger("received_at").schema)
        self.stored = self._side("stored_rows", STORED_ROWS_SCHEMA)
        self.totals = OverwriteTable(self.folder / "totals", CONFIRMATIONS_SCHEMA)

    def process(self, batch: DataFrame) -> None:
        epoch = self.totals.versions.number()
        is_retry = self._begin(epoch)
        batch = batch.withColumn("turn", F.lit(epoch).cast("long"))
        is_reading = F.col("arrival_no").isNotNull()
        extents = run_concurrently(
            batch.sparkSession,
            lambda: self._keep_readings(batch.filter(is_reading)),
            lambda: self._keep_stored_rows(batch.filter(~is_reading)),
        )
        if is_retry:
            extents = self._extents_of(epoch)
        self.totals.replace(self._totals_after(epoch, *extents))

    def result(self) -> DataFrame:
        if self.totals.versions.current() is None:
            return self._totals_after(0, *self._extents_of(0))
        return self.totals.read()

    def _side(self, name: str, base_schema: StructType) -> DatedTable:
        schema_with_epoch = StructType([*base_schema, *schema(turn=LONG)])
        return self._dated_table(name, schema_with_epoch, "collected_at", SNAPSHOT_KEY)

    def _begin(self, turn: int) -> bool:
        """Mark the epoch as started and return whether rows may already be persisted for it."""
        if not turn:
            return bool(self.ledger.dates() or self.stored.dates())
        if self.folder.read_note(_EPOCH_FILE) == str(turn):
            return True
        self.folder.write_note(_EPOCH_FILE, str(turn))
        return False

    def _keep_readings(self, readings: DataFrame) -> Extent:
        with recorded(self.ledger, readings) as received:
            return received.extent

    def _keep_stored_rows(self, rows: DataFrame) -> Extent:
        extent = measure_extent(rows, "collected_at")
        self.stored.append_new(rows.select(*self.stored.schema.names), extent)
        return extent

    def _extents_of(self, turn: int) -> list[Extent]:
        sides = [
            table.read().filter(_is_in_epoch(turn))
            for table in (self.ledger, self.stored)
        ]
        return [measure_extent(rows, "collected_at") for rows in sides]

    def _totals_after(self, turn: int, received: Extent, loaded: Extent) -> DataFrame:
        """Return the totals updated with an epoch's readings and stored rows.

        ``received`` is the extent of the readings and ``loaded`` is that of the stored rows.
        """
        readings, stored_rows = (
            table.read(extent.dates)
            .filter(_is_in_epoch(turn))
            .select(*SNAPSHOT_KEY, time_col)
            for table, extent, time_col in [
                (self.ledger, received, "received_at"),
                (self.stored, loaded, "inserted_at"),
            ]
        )
        matches = union_by_name(
            self.stored.matched(readings, received),
            self.ledger.matched(stored_rows, loaded).filter(~_is_in_epoch(turn)),
        )
        deltas = outcome_changes(
            readings, matches.dropna(subset=_TIMESTAMP_COLUMNS), self.deadline
        )
        return (
            union_by_name(self.totals.read(), deltas)
            .groupBy("received_hour")
            .agg(*map(total, _OUTCOMES))
            .withColumn("readings", sum(map(F.col, _OUTCOMES)))
            .select(*CONFIRMATIONS_SCHEMA.names)
        )


def _is_in_epoch(turn: int) -> Column:
    """Return a predicate for rows in epoch ``turn``. All rows match until totals first exist."""
    return F.col("turn").eqNullSafe(turn) if turn else F.lit(True)
