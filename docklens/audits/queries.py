"""Audit queries that run over a capture's full tables."""

from pyspark.sql import DataFrame, SparkSession

from docklens.audits import deliveries, drift, history
from docklens.ingest.validation import validate_messages, is_accepted
from docklens.sources.capture import Capture


def feed_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collection cycle for unparseable pages, missing keys, duplicates and truncation."""
    return deliveries.audit_feed_cycles(Capture(spark, data_dir).pages())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the API's fields and JSON types per cycle, with changes in their relative frequency."""
    return drift.detect_schema_drift(Capture(spark, data_dir).pages())


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejections by hour and reason, showing whether one station or many caused them."""
    validated = validate_messages(Capture(spark, data_dir).messages())
    return deliveries.rejections_by_hour(validated.filter(~is_accepted()))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that were sent more than once with different payloads."""
    return deliveries.conflicting_resends(Capture(spark, data_dir).readings())


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's history and their overlap with network-wide blackouts."""
    return history.collection_gaps(Capture(spark, data_dir).snapshots())


def frozen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that repeated the same stale report for six hours or more."""
    return history.frozen_stations(Capture(spark, data_dir).snapshots())


def coherence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day of history against six consistency rules not enforced by table constraints."""
    return history.check_coherence(Capture(spark, data_dir).snapshots())


def load_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collection-to-load lag and the number of out-of-order rows per hour."""
    return history.compute_load_lag(Capture(spark, data_dir).snapshots())


def reconcile_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored latest state with the snapshot history."""
    capture = Capture(spark, data_dir)
    return history.reconcile_latest(capture.state(), capture.snapshots())
