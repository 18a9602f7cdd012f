"""Time bounds of a batch, used for partition pruning and predicate pushdown on large tables."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions import ColumnOrName
from docklens.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    from_micros,
    interval_no,
    micros,
    utc_date,
)

# Start and end in epoch microseconds, both inclusive.
Span = tuple[int, int]

# Above this many spans the filter costs more than it saves, so a single bounding span is used.
_MAX_SPANS = 16


@dataclass
class Extent:
    """Row count and time span of a batch for each UTC date.

    ``hours`` holds the date, row count and span of each non-empty hourly bucket.
    """

    counts: dict[date, int] = field(default_factory=dict)
    spans: dict[date, Span] = field(default_factory=dict)
    hours: list[tuple[date, int, Span]] = field(default_factory=list)

    def add_hour(self, day: date, count: int, span: Span) -> None:
        self.hours.append((day, count, span))
        if existing_span := self.spans.get(day):
            span = (min(existing_span[0], span[0]), max(existing_span[1], span[1]))
        self.counts[day], self.spans[day] = self.counts.get(day, 0) + count, span

    @property
    def rows(self) -> int:
        return sum(self.counts.values())

    @property
    def dates(self) -> list[date]:
        return sorted(self.spans)

    def on(self, dates: Iterable[date]) -> "Extent":
        """Return the extent restricted to ``dates``."""
        days = self.spans.keys() & set(dates)
        counts, spans = (
            {day: by_day[day] for day in days} for by_day in (self.counts, self.spans)
        )
        return Extent(counts, spans, [hour for hour in self.hours if hour[0] in days])

    def widened(self, interval: timedelta) -> "Extent":
        """Return the extent with each date's span expanded to ``interval`` boundaries."""
        step = micros(interval)
        spans = {
            day: (start - start % step, end - end % step + step - 1)
            for day, (start, end) in self.spans.items()
        }
        return Extent(self.counts, spans, self.hours)

    def split(self, row_budget: int) -> tuple["Extent", "Extent"]:
        """Split into the sparsest hours, totalling at most ``row_budget`` rows, and the rest.

        A sparse hour between two dense hours on the same date is assigned to the dense extent.
        """
        sparse = Extent()
        dense = Extent()
        candidate_hours = []
        for hour in sorted(self.hours, key=lambda hour: hour[1]):
            row_budget -= hour[1]
            if row_budget >= 0:
                candidate_hours.append(hour)
            else:
                dense.add_hour(*hour)
        for day, count, span in candidate_hours:
            is_between = (
                day in dense.spans
                and dense.spans[day][0] < span[0] < dense.spans[day][1]
            )
            (dense if is_between else sparse).add_hour(day, count, span)
        return sparse, dense

    def covers(self, time_col: str) -> Column:
        """Build a Parquet pushdown predicate that matches a superset of the measured timestamps."""
        spans = sorted(self.spans.values())
        if len(spans) > _MAX_SPANS:
            spans = [(spans[0][0], spans[-1][1])]
        return _within(time_col, spans)


def measure_extents(
    df: DataFrame, time_col: ColumnOrName, condition: Column
) -> Mapping[bool, Extent]:
    """Compute separate extents for the rows where ``condition`` is true and false.

    ``time_col`` must be non-null. Runs in a single pass and collects at most two rows per hour.
    """
    min_time = F.min(time_col)
    max_time = F.max(time_col)
    hourly_df = df.groupBy(
        condition.alias("side"), interval_no(time_col, HOUR).alias("hour")
    ).agg(
        utc_date(min_time),
        F.count("*"),
        F.unix_micros(min_time),
        F.unix_micros(max_time),
    )
    extents = defaultdict(Extent)
    for is_match, _, day, count, *span in hourly_df.collect():
        extents[is_match].add_hour(day, count, tuple(span))
    return extents


def measure_extent(df: DataFrame, time_col: ColumnOrName) -> Extent:
    return measure_extents(df, time_col, F.lit(True))[True]


def date_range_predicate(time_col: str, dates: Iterable[date]) -> Column:
    """Match ``time_col`` against the given UTC dates, using ranges to allow Parquet pushdown."""
    spans: list[Span] = []
    for day in sorted(dates):
        start = micros(day - EPOCH)
        is_contiguous = spans and spans[-1][1] == start - 1
        spans.append(
            (spans.pop()[0] if is_contiguous else start, start + micros(DAY) - 1)
        )
    return _within(time_col, spans)


def _within(time_col: str, spans: Sequence[Span]) -> Column:
    predicates = [
        F.col(time_col).between(from_micros(start), from_micros(end))
        for start, end in spans
    ]
    return reduce(or_, predicates, F.lit(False))
