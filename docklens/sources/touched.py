"""Incremental recomputation of the groups in a derived table that are affected by new rows."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import DAY, interval_start
from docklens.operators.extent import Extent
from docklens.operators.frames import union_by_name
from docklens.operators.keyed import broadcast_if_small
from docklens.sources.tables import DatedTable

_REWRITE_MARKER_FILE = "_rewriting"


@dataclass(frozen=True)
class Touched:
    """The groups to recompute: all groups on the ``whole`` dates, plus any containing ``rows``.

    Groups are keyed by a time bucket of ``width``, which must divide a day evenly, and the ``by``
    columns. ``rows`` must have those columns and ``collected_at``, and fall within ``extent``.
    """

    rows: DataFrame | None = None
    extent: Extent = field(default_factory=Extent)
    whole: frozenset[date] = frozenset()
    width: timedelta = DAY
    by: tuple[str, ...] = ()

    @property
    def dates(self) -> list[date]:
        return sorted({*self.whole, *self.extent.dates})

    def per(self, width: timedelta, *by: str) -> "Touched":
        return replace(self, width=width, by=by)

    def including(self, dates: Iterable[date]) -> "Touched":
        return replace(self, whole=self.whole.union(dates))

    def inside(self, table: DatedTable) -> DataFrame:
        """Read the rows in the affected groups, pushing the time filter down to Parquet."""
        full_date_rows = table.read(self.whole)
        partial_extent = self._partly.widened(self.width)
        if not partial_extent.rows:
            return full_date_rows
        candidates = table.read(partial_extent.dates).filter(
            partial_extent.covers(table.time)
        )
        return full_date_rows.unionByName(
            self._matched(candidates, table.time, "left_semi")
        )

    def beside(self, table: DatedTable) -> DataFrame:
        """Read the unaffected rows in the same date partitions."""
        df = table.read(self._partly.dates)
        return self._matched(df, table.time, "left_anti") if self._partly.rows else df

    @property
    def _partly(self) -> Extent:
        return self.extent.on(set(self.extent.dates) - self.whole)

    def _matched(self, df: DataFrame, time_col: str, how: str) -> DataFrame:
        start = interval_start("collected_at", self.width).alias("_start")
        groups = broadcast_if_small(
            self.rows.select(start, *self.by).distinct(), self.extent.rows
        )
        keyed_df = df.withColumn("_start", interval_start(F.col(time_col), self.width))
        return keyed_df.join(groups, ["_start", *self.by], how).drop("_start")


@contextmanager
def rewriting(table: DatedTable, dates: Iterable[date]) -> Iterator[None]:
    """Mark the date partitions as being rewritten; clear the marker only if the block succeeds."""
    table.folder.write_note(
        _REWRITE_MARKER_FILE, " ".join(str(day.toordinal()) for day in dates)
    )
    yield
    table.folder.write_note(_REWRITE_MARKER_FILE)


def get_interrupted_dates(table: DatedTable) -> list[date]:
    """Return the dates whose partitions may be inconsistent after an interrupted rewrite."""
    marker = table.folder.read_note(_REWRITE_MARKER_FILE) or ""
    return [date.fromordinal(int(ordinal)) for ordinal in marker.split()]


def recompute_groups(
    table: DatedTable, touched: Touched, compute: Callable[[Touched], DataFrame]
) -> None:
    """Overwrite the affected groups with the output of ``compute``.

    Unaffected rows in the same date partitions are copied, and no other partitions are read.
    Partitions left partially written by an earlier attempt are recomputed in full.
    """
    touched = touched.including(get_interrupted_dates(table))
    if touched.dates:
        with rewriting(table, touched.dates):
            table.replace_dates(union_by_name(compute(touched), touched.beside(table)))
