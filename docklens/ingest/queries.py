"""Queries that run individual load steps against a capture's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_lit, now
from docklens.ingest import feed, load
from docklens.ingest.enrichment import with_state_columns
from docklens.ingest.validation import validate_messages, filter_valid_readings
from docklens.marts.latest import upsert_latest, with_merge_action
from docklens.operators.frames import cast_decimals_to_double
from docklens.schemas import (
    PAYLOAD_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOT_KEY,
    STATION_FIELDS,
)
from docklens.sources.capture import Capture
from docklens.sources.warehouse import Warehouse


def normalize_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the landed pages' keyed records to station fields, with page and position."""
    return feed.normalize_records(feed.explode_pages(Capture(spark, data_dir).pages()))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail validation to the quarantine table and return its contents."""
    quarantine = Warehouse.temporary(spark).quarantine
    load.write_rejected_rows(
        quarantine, validate_messages(Capture(spark, data_dir).messages())
    )
    return quarantine.read().select("msg_offset", "msg_value", "reject_reason")


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive occupancy, status and state predicates for every reading, valid or not."""
    enriched = with_state_columns(Capture(spark, data_dir).readings())
    return enriched.drop(*PAYLOAD_FIELDS, "received_at").distinct()


def load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings accepted, rejected, appended and ignored as duplicates per load cycle."""
    capture = Capture(spark, data_dir)
    return load.count_by_cycle(capture.readings(), capture.snapshots())
