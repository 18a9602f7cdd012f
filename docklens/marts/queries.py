"""Statistics, rankings, indicators and checks over a capture's snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklens.functions.clock import DAY, utc_midnight
from docklens.marts import indicators, statistics
from docklens.marts.latest import build_latest_from_history
from docklens.operators.frames import cast_decimals_to_double
from docklens.sources.capture import CAPTURED_AT, Capture
from docklens.sources.warehouse import Warehouse


def _read_snapshots_since(
    spark: SparkSession, data_dir: str, start: datetime
) -> DataFrame:
    return Capture(spark, data_dir).snapshots(start)


def refresh_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly statistics table from the full history and return its contents."""
    table = Warehouse.temporary(spark).hourly
    table.replace(statistics.hourly_stats(Capture(spark, data_dir).snapshots()))
    return cast_decimals_to_double(table.read().drop(table.partition))


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily statistics table from the full history and return its contents."""
    table = Warehouse.temporary(spark).daily
    table.replace(statistics.daily_stats(Capture(spark, data_dir).snapshots()))
    return cast_decimals_to_double(table.read().drop(table.partition))


def network_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return current station counts by status, bikes by type, free docks and mean occupancy."""
    recent = _read_snapshots_since(spark, data_dir, as_of - indicators.OVERVIEW_WINDOW)
    return cast_decimals_to_double(
        indicators.network_overview(build_latest_from_history(recent), as_of)
    )


def hourly_network_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return hourly network bike availability, occupancy and shortages for the last 24 hours."""
    recent = _read_snapshots_since(spark, data_dir, as_of - indicators.CURVE_WINDOW)
    return cast_decimals_to_double(
        indicators.hourly_curve(statistics.hourly_stats(recent), as_of)
    )


def fleet_mix_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return hourly mechanical and electric bike totals for the last 24 hours."""
    recent = _read_snapshots_since(spark, data_dir, as_of - indicators.FLEET_WINDOW)
    return cast_decimals_to_double(indicators.fleet_mix(recent, as_of))


def problem_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return the 20 stations most often out of service in the last seven days."""
    recent = _read_snapshots_since(spark, data_dir, as_of - indicators.PROBLEM_WINDOW)
    return cast_decimals_to_double(indicators.problem_stations(recent, as_of))


def daily_network_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return daily network bike availability, occupancy and shortages for the last week."""
    recent = _read_snapshots_since(
        spark, data_dir, utc_midnight(as_of) - indicators.TREND_WINDOW
    )
    return cast_decimals_to_double(
        indicators.daily_trend(statistics.daily_stats(recent), as_of)
    )


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return usage patterns by day of week and hour for the last 30 days."""
    recent = _read_snapshots_since(spark, data_dir, as_of - indicators.HEATMAP_WINDOW)
    return cast_decimals_to_double(
        indicators.weekday_heatmap(statistics.hourly_stats(recent), as_of)
    )
