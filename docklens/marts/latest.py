"""The latest-state table: one row per station, replaced only by a strictly newer reading."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_lit
from docklens.functions.station import CLOSED
from docklens.ingest.enrichment import enrich
from docklens.operators.frames import union_by_name
from docklens.operators.keyed import first_per_key, get_latest_snapshots
from docklens.schemas import LATEST_SCHEMA, STATION_FIELDS
from docklens.sources.warehouse import Warehouse


def build_latest_from_history(
    snapshots: DataFrame, closed_label: str = CLOSED
) -> DataFrame:
    """Return the latest snapshot for each station, with its load time as ``updated_at``."""
    latest = enrich(get_latest_snapshots(snapshots, "inserted_at"), closed_label)
    return latest.withColumnRenamed("inserted_at", "updated_at").select(
        *LATEST_SCHEMA.names
    )


def merge_latest(
    existing: DataFrame, incoming: DataFrame, closed_label: str = CLOSED
) -> DataFrame:
    """Merge ``incoming`` rows, which need ``arrival_no`` and ``updated_at``, into the latest state.

    The newest row replaces all columns, including with nulls. Ties go to the existing row, then to
    the earliest arrival. An existing row with a null ``collected_at`` is never replaced, because
    no timestamp compares as strictly later than null.
    """
    columns = [*STATION_FIELDS, "updated_at"]
    candidates = union_by_name(
        existing.select(*columns), incoming.select(*columns, "arrival_no")
    )
    is_existing = F.col("arrival_no").isNull()
    null_time_rank = (
        F.when(F.col("collected_at").isNotNull(), 0).when(is_existing, -1).otherwise(1)
    )
    precedence = F.struct(
        null_time_rank, -F.unix_micros("collected_at"), ~is_existing, "arrival_no"
    )
    latest = first_per_key(candidates, ["station_code"], precedence)
    return enrich(latest, closed_label).select(*LATEST_SCHEMA.names)


def merge_into_latest(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Merge ``incoming`` and replace the table. The old version stays readable until replaced."""
    merged = merge_latest(warehouse.latest.read(), incoming, warehouse.closed_label)
    warehouse.latest.replace(merged)


def upsert_latest(
    warehouse: Warehouse, readings: DataFrame, loaded_at: datetime
) -> None:
    """Upsert valid readings into the warehouse's latest-state table."""
    merge_into_latest(
        warehouse, readings.withColumn("updated_at", timestamp_lit(loaded_at))
    )


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``merge_action``: ``inserted``, ``updated`` or ``kept``, relative to ``before``."""
    previous = before.select("station_code", F.struct("collected_at").alias("earlier"))
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("collected_at") > F.col("earlier.collected_at"), "updated")
        .otherwise("kept")
    )
    joined = after.join(previous, "station_code", "left")
    return joined.withColumn("merge_action", action).drop("earlier")
