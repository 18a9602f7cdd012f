"""Load one batch into the warehouse.

There is no cross-table transaction. Instead, every write is idempotent, so retrying a batch
after a failure at any point produces the same tables as a single successful run.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import MINUTE, timestamp_lit, interval_start, now
from docklens.ingest.enrichment import enrich
from docklens.ingest.validation import (
    Rules,
    validate_messages,
    validate_readings,
    is_accepted,
)
from docklens.marts.latest import upsert_latest
from docklens.operators.extent import Extent, measure_extent, measure_extents
from docklens.operators.frames import union_by_name, total
from docklens.operators.keyed import (
    first_per_key,
    get_latest_snapshots,
    anti_join_existing,
)
from docklens.schemas import MESSAGE_POSITION_FIELDS, SNAPSHOT_KEY, STATION_FIELDS
from docklens.session import cached, run_concurrently
from docklens.sources.tables import DatedTable
from docklens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadCounts:
    """``accepted`` and ``rejected`` count deliveries; ``appended`` counts new snapshots."""

    accepted: int = 0
    rejected: int = 0
    appended: int = 0

    def __add__(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(
            self.accepted + other.accepted,
            self.rejected + other.rejected,
            self.appended + other.appended,
        )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first reading to arrive for each station and collection time."""
    return first_per_key(readings, SNAPSHOT_KEY, "arrival_no")


def write_rejected_rows(
    table: DatedTable, validated: DataFrame, extent: Extent | None = None
) -> int:
    """Append a batch's rejected rows to ``table``, deduplicating redeliveries."""
    rejected = validated.filter(~is_accepted()).select(*table.schema.names)
    return table.append_new(rejected.distinct(), extent)


def append_snapshots(
    warehouse: Warehouse, readings: DataFrame, extent: Extent, loaded_at: datetime
) -> int:
    """Append valid, deduplicated readings to the history. Existing keys are never overwritten."""
    snapshots = enrich(readings, warehouse.closed_label).withColumns(
        {
            "snapshot_id": F.xxhash64(*SNAPSHOT_KEY),
            "inserted_at": timestamp_lit(loaded_at),
        }
    )
    appended = warehouse.history.append_new(snapshots, extent)
    warehouse.freshness.note_load(extent.dates, readings)
    return appended


def store_readings(
    warehouse: Warehouse, readings: DataFrame, extent: Extent, loaded_at: datetime
) -> int:
    """Append valid readings, upsert the latest state, and return the number of new snapshots."""
    if not extent.rows:
        return 0
    with cached(
        deduplicate_readings(readings.select("arrival_no", *STATION_FIELDS))
    ) as deduplicated:
        appended = append_snapshots(warehouse, deduplicated, extent, loaded_at)
        # Upsert from the whole batch, not just the appended rows: a retry appends nothing.
        latest = get_latest_snapshots(deduplicated).withColumn("arrival_no", F.lit(0))
        upsert_latest(warehouse, latest, loaded_at)
    return appended


def check_for_load(messages: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Decode and validate raw messages, and drop the payloads of the valid ones."""
    # Only the quarantine needs the payload, which accounts for most of a batch's size.
    payload = F.when(~is_accepted(), F.col("msg_value"))
    return validate_messages(messages, rules).withColumn("msg_value", payload)


def load_message_batch(
    warehouse: Warehouse,
    messages: DataFrame,
    loaded_at: datetime | None = None,
    rules: Rules = Rules(),
) -> LoadCounts:
    """Decode and validate raw messages, then write quarantine, history and latest state."""
    return load_checked_batch(warehouse, check_for_load(messages, rules), loaded_at)


def load_checked_batch(
    warehouse: Warehouse, validated: DataFrame, loaded_at: datetime | None = None
) -> LoadCounts:
    """Write the result of ``check_for_load`` to quarantine, history and latest state."""
    with_arrival_no = validated.withColumn(
        "arrival_no", F.struct(*MESSAGE_POSITION_FIELDS)
    )
    return _load(warehouse, with_arrival_no, warehouse.quarantine, loaded_at or now())


def load_reading_batch(
    warehouse: Warehouse, readings: DataFrame, loaded_at: datetime | None = None
) -> LoadCounts:
    """Validate typed readings, then write rejected readings, history and latest state."""
    validated = validate_readings(readings)
    return _load(warehouse, validated, warehouse.rejected_readings, loaded_at or now())


def _load(
    warehouse: Warehouse,
    validated: DataFrame,
    reject_table: DatedTable,
    loaded_at: datetime,
) -> LoadCounts:
    partition_time = F.when(is_accepted(), F.col("collected_at")).otherwise(
        F.col(reject_table.time)
    )
    with cached(validated):
        extents = measure_extents(validated, partition_time, is_accepted())
        accepted_extent = extents[True]
        rejected_extent = extents[False]
        appended, _ = run_concurrently(
            validated.sparkSession,
            lambda: store_readings(
                warehouse, validated.filter(is_accepted()), accepted_extent, loaded_at
            ),
            lambda: write_rejected_rows(reject_table, validated, rejected_extent),
        )
    return LoadCounts(accepted_extent.rows, rejected_extent.rows, appended)


def count_by_cycle(
    readings: DataFrame, history: DataFrame, cycle: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count, per cycle, the ``readings`` a load into ``history`` would accept, reject and append."""
    validated = validate_readings(readings).withColumn(
        "cycle_start", interval_start("received_at", cycle)
    )
    extent = measure_extent(validated.filter(is_accepted()), "collected_at")
    delivery_counts = validated.groupBy("cycle_start").agg(
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(~is_accepted()).alias("rejected"),
    )
    deduplicated = (
        validated.filter(is_accepted())
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min_by("cycle_start", "arrival_no").alias("cycle_start"))
    )
    existing = history.filter(extent.covers("collected_at"))
    new_rows = anti_join_existing(
        deduplicated, existing, SNAPSHOT_KEY, extent.rows
    ).select("cycle_start", F.lit(1).alias("appended"))
    return (
        union_by_name(delivery_counts, new_rows)
        .groupBy("cycle_start")
        .agg(total("accepted"), total("rejected"), total("appended"))
        .withColumn("ignored", F.col("accepted") - F.col("appended"))
    )
