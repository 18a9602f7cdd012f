"""Streaming jobs that process a capture's entire log and return the stored results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import DAY, utc_midnight
from docklens.functions.parsing import iso_instant
from docklens.ingest import redrive
from docklens.ingest.validation import Rules
from docklens.operators.frames import cast_decimals_to_double, create_literal_df
from docklens.schemas import SNAPSHOT_FIELDS, STATION_FIELDS
from docklens.sources.capture import CAPTURED_AT, Capture
from docklens.sources.logs import Batching
from docklens.sources.scratch import create_scratch_folder
from docklens.sources.topics import FolderTopic
from docklens.sources.warehouse import Warehouse
from docklens.streaming import stations, windows
from docklens.streaming.confirmation import (
    LoadConfirmationMonitor,
    build_confirmation_stream,
)
from docklens.streaming.consumers import Consumers
from docklens.streaming.monitor import Monitor
from docklens.streaming.publisher import publish_readings, publish_pending_pages
from docklens.streaming.recovery import create_crashed_warehouse

# Split even short logs into multiple batches, so later batches run against existing state.
_MULTI_BATCH_CONFIG = Batching(at_least=3)

_STRICT_CAPACITY_RULES = Rules(
    extra=(("over_capacity", "capacity = 0 OR bikes_available > capacity"),)
)


def consume_partitioned_topic(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURED_AT,
    partitions: int = 4,
    batch_config: Batching = Batching(at_least=2),
) -> DataFrame:
    """Run the loader and two monitors on one partitioned topic and summarize outcomes per key."""
    capture = Capture(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    topic = FolderTopic((warehouse.folder / "topic").path, batch_config)
    publish_readings(capture.readings(), topic, partitions)
    consumers = Consumers(warehouse)
    consumers.unusual.learn(capture.snapshots(), before=utc_midnight(as_of) - DAY)
    consumers.drain(topic)
    return consumers.by_key(topic.read(spark))


def _run_monitor(
    monitor_cls: type[Monitor], spark: SparkSession, data_dir: str
) -> DataFrame:
    monitor = monitor_cls(spark, create_scratch_folder(spark, "monitor").path)
    return monitor.drain(Capture(spark, data_dir, _MULTI_BATCH_CONFIG).reading_stream())


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly station statistics, updating past hours when late readings arrive."""
    return cast_decimals_to_double(
        _run_monitor(windows.HourlyStatsMonitor, spark, data_dir)
    ).select(
        "hour_bucket",
        "station_code",
        "station_name",
        "avg_bikes_available",
        "avg_occupancy_rate",
        "snapshot_count",
        "saturated_count",
        "empty_count",
    )


def stream_network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network totals per five-minute window, counting each station once."""
    return _run_monitor(windows.NetworkOverviewMonitor, spark, data_dir)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coherence and freshness over sliding ten-minute windows, including empty windows."""
    return _run_monitor(windows.QualityMonitor, spark, data_dir)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per station transition between in service, closed and out of service."""
    return _run_monitor(stations.StatusChangeMonitor, spark, data_dir)


def stream_empty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least an hour in which a station open for rental reported no bikes."""
    return _run_monitor(stations.EmptyStationMonitor, spark, data_dir)


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations last seen more than ten minutes before the end of the stream."""
    return _run_monitor(stations.SilenceMonitor, spark, data_dir)


def stream_unusual_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Detect anomalous readings using station baselines built from data before yesterday."""
    capture = Capture(spark, data_dir, _MULTI_BATCH_CONFIG)
    monitor = stations.UnusualReadingMonitor(
        spark, create_scratch_folder(spark, "monitor").path
    )
    monitor.learn(capture.snapshots(), before=utc_midnight(as_of) - DAY)
    return monitor.drain(capture.reading_stream())


def stream_load_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings loaded into the history table on time, late or never, per hour received."""
    capture = Capture(spark, data_dir, _MULTI_BATCH_CONFIG)
    monitor = LoadConfirmationMonitor(
        spark, create_scratch_folder(spark, "monitor").path
    )
    return monitor.drain(
        build_confirmation_stream(capture.reading_stream(), capture.snapshot_stream())
    )
