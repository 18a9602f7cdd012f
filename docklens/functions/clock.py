"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds, which makes results independent of the session time
zone and avoids per-row calendar conversions.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklens.functions import ColumnOrName, as_column, reusable
from docklens.functions.rounding import integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = date(1970, 1, 1)
NETWORK_ZONE = "CET"


def now() -> datetime:
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_midnight(dt: datetime) -> datetime:
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def micros(span: timedelta) -> int:
    return span // MICROSECOND


def timestamp_lit(dt: datetime) -> Column:
    return F.lit(as_utc(dt))


def from_micros(epoch_micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp column, or null for None."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def is_at_or_after(time: ColumnOrName, start: datetime) -> Column:
    """Check ``time >= start``, with no upper bound. Supports Parquet predicate pushdown."""
    return as_column(time) >= timestamp_lit(start)


@reusable
def shift(time: ColumnOrName, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + micros(span))


@reusable
def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return to_seconds(micros_between(start, end))


def to_seconds(microseconds: ColumnOrName) -> Column:
    return as_column(microseconds) / micros(SECOND)


def _floored_micros(time: ColumnOrName, width: timedelta) -> Column:
    epoch_micros = F.unix_micros(time)
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(width)))


@reusable
def interval_start(time: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the epoch-aligned interval containing ``time``."""
    return F.timestamp_micros(_floored_micros(time, width))


@reusable
def interval_no(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the interval containing ``time``."""
    return integer_divide(_floored_micros(time, width), F.lit(micros(width)))


def interval_start_from_index(index: ColumnOrName, width: timedelta) -> Column:
    return F.timestamp_micros(as_column(index).cast("long") * micros(width))


def hour_start(time: ColumnOrName = "collected_at") -> Column:
    return interval_start(time, HOUR)


def day_start(time: ColumnOrName = "collected_at") -> Column:
    return interval_start(time, DAY)


@reusable
def utc_date(time: ColumnOrName = "collected_at") -> Column:
    return F.date_from_unix_date(interval_no(time, DAY).cast("int"))


@reusable
def hour_of_day(time: ColumnOrName = "collected_at") -> Column:
    return F.pmod(interval_no(time, HOUR), F.lit(24)).cast("int")


def is_weekend(time: ColumnOrName = "collected_at") -> Column:
    return F.weekday(utc_date(time)) >= 5


def day_type(weekend_flag: ColumnOrName) -> Column:
    return F.when(as_column(weekend_flag), "weekend").otherwise("weekday")


def to_local_time(time: ColumnOrName, time_zone: str) -> Column:
    """Shift ``time`` to ``time_zone`` so that the functions above return local dates and times."""
    return F.from_utc_timestamp(time, time_zone)
