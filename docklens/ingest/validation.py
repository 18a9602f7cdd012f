"""Validate rows against the history table's constraints.

An invalid row gets the name of the first rule it violates as its ``reject_reason``. It is
quarantined with that reason and never fails a load.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions import reusable
from docklens.ingest.messages import unpack, with_instants
from docklens.operators.frames import with_column_once
from docklens.schemas import COUNT_FIELDS, FLAG_FIELDS, READINGS_SCHEMA

# Column limits of the history table.
MAX_COUNT = 32_767
MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 200
OCCUPANCY_LIMIT = 10

# Ranges reserved in arrival_no for a page's records, which share an offset, and for partitions.
_MESSAGES_PER_OFFSET = 4_096
_PARTITIONS = 4_096


@dataclass(frozen=True)
class Rules:
    """Configurable validation rules.

    ``extra`` pairs a reason with a SQL predicate over the station fields that rejects a row.
    These are evaluated in order, after the mandatory storage constraints.
    """

    max_code_length: int = MAX_CODE_LENGTH
    max_name_length: int = MAX_NAME_LENGTH
    extra: tuple[tuple[str, str], ...] = ()


def _reject_reason(
    rules: Rules, is_malformed: Column, lacks_time: Column, has_bad_time: Column
) -> Column:
    code = F.col("station_code")
    name = F.col("station_name")
    capacity = F.col("capacity")
    overflows = F.col("bikes_available") >= capacity.cast("long") * OCCUPANCY_LIMIT
    too_long = (F.length(code) > rules.max_code_length) | (
        F.length(name) > rules.max_name_length
    )
    constraints = {
        "malformed": is_malformed,
        "missing_station_code": code.isNull() | (code == ""),
        "negative_capacity": capacity < 0,
        "missing_required": reduce(
            or_, map(F.isnull, [*COUNT_FIELDS, *FLAG_FIELDS]), lacks_time
        ),
        "count_out_of_range": (F.least(*COUNT_FIELDS) < 0)
        | (F.greatest(*COUNT_FIELDS) > MAX_COUNT),
        "too_long": too_long,
        "bad_timestamp": has_bad_time,
        "occupancy_overflow": (capacity > 0) & overflows,
    }
    checks = [
        *constraints.items(),
        *[(reason, F.expr(sql)) for reason, sql in rules.extra],
    ]
    return F.coalesce(*[F.when(is_violated, reason) for reason, is_violated in checks])


@reusable
def _reading_reject_reason() -> Column:
    always_false = F.lit(False)
    return _reject_reason(
        Rules(),
        always_false,
        lacks_time=F.isnull("collected_at"),
        has_bad_time=always_false,
    )


@reusable
def _message_reject_reason(times_as_sent: str, rules: Rules) -> Column:
    raw_times = F.col(times_as_sent)
    # An empty report time is valid: the feed uses it for stations that have never reported.
    bad_report_time = (raw_times["last_reported"] != "") & F.isnull("last_reported")
    return _reject_reason(
        rules,
        F.col("is_malformed"),
        lacks_time=raw_times["collected_at"].isNull(),
        has_bad_time=F.isnull("collected_at") | bad_report_time,
    )


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to readings that are already typed."""
    return readings.withColumn("reject_reason", _reading_reject_reason())


def validate_messages(messages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the decoded station fields and ``reject_reason`` to raw messages."""
    unpacked = unpack(messages).withColumn(
        "_sent", F.struct("last_reported", "collected_at")
    )
    validated = with_instants(unpacked).withColumn(
        "reject_reason", _message_reject_reason("_sent", rules)
    )
    return validated.drop("_sent", "is_malformed")


def is_accepted() -> Column:
    return F.col("reject_reason").isNull()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    return validate_readings(readings).filter(is_accepted()).drop("reject_reason")


def as_readings(messages: DataFrame) -> DataFrame:
    """Convert a topic's messages to the readings that the monitors consume."""
    return checked_as_readings(validate_messages(messages))


def checked_as_readings(checked: DataFrame) -> DataFrame:
    """Convert the result of ``validate_messages`` to readings.

    Rejected messages get a null station code, so that every monitor rejects them too.
    """
    partition_position = F.col("msg_offset") * _MESSAGES_PER_OFFSET + F.col("msg_index")
    arrival_no = partition_position * _PARTITIONS + F.col("msg_partition")
    code = F.when(is_accepted(), F.col("station_code"))
    checked = checked.withColumns({"arrival_no": arrival_no, "station_code": code})
    return with_column_once(
        checked, "_reading", F.struct(*READINGS_SCHEMA.names)
    ).select("_reading.*")


def with_message_position(events: DataFrame) -> DataFrame:
    """Add the offset, index and partition that ``as_readings`` packed into ``arrival_no``."""
    partition_position = f"arrival_no DIV {_PARTITIONS}"
    return events.withColumns(
        {
            "msg_offset": F.expr(f"{partition_position} DIV {_MESSAGES_PER_OFFSET}"),
            "msg_index": (F.expr(partition_position) % _MESSAGES_PER_OFFSET).cast(
                "int"
            ),
            "msg_partition": (F.col("arrival_no") % _PARTITIONS).cast("int"),
        }
    )
