"""Query entry points that run each analysis over a capture's full tables."""

from pyspark.sql import DataFrame, SparkSession

from docklens.analytics import flows, patterns, shortages, sketches, timeline
from docklens.sources.capture import Capture
from docklens.sources.scratch import create_scratch_folder
from docklens.sources.tables import OverwriteTable


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes during which a station stayed empty or saturated, with recovery times."""
    return shortages.shortage_episodes(Capture(spark, data_dir).snapshots())


def outage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's outage count, repair times and time between failures."""
    return shortages.outage_reliability(Capture(spark, data_dir).snapshots())


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent empty, saturated or out of service per station and day."""
    return shortages.time_weighted_availability(Capture(spark, data_dir).snapshots())


def chronic_shortage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a bike shortage on three or more consecutive days."""
    return shortages.chronic_shortage_streaks(Capture(spark, data_dir).snapshots())


def hourly_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes taken and returned per station and hour."""
    return flows.hourly_flows(Capture(spark, data_dir).snapshots())


def bikes_in_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute docked bikes and estimated bikes in use per hour."""
    return flows.bikes_in_circulation(Capture(spark, data_dir).snapshots())


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely truck visits and the station's next shortage after each."""
    return flows.rebalancing_events(Capture(spark, data_dir).snapshots())


def electric_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily preference for electric bikes relative to their share of available bikes."""
    return flows.compute_electric_preference(Capture(spark, data_dir).snapshots())


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's fullest and emptiest local hour, for weekdays and weekends."""
    return patterns.peak_hours(Capture(spark, data_dir).snapshots())


def rolling_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour availability and shortage metrics per station and hour."""
    return patterns.rolling_availability(Capture(spark, data_dir).snapshots())


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily metrics with the same weekday of the previous week."""
    return patterns.week_over_week(Capture(spark, data_dir).snapshots())


def availability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability by day, hour of day and status, with all subtotals."""
    return patterns.availability_cube(Capture(spark, data_dir).snapshots())


def anomalous_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a station's mean bike count was an outlier against its own baseline."""
    return patterns.anomalous_days(Capture(spark, data_dir).snapshots())


def resample_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to 15-minute intervals, forward-filling short gaps only."""
    return timeline.resample(Capture(spark, data_dir).snapshots())


def network_state_at_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network totals from the latest warehouse state as of each past cycle."""
    capture = Capture(spark, data_dir)
    return timeline.state_as_of_runs(capture.snapshots(), capture.cycle_runs())


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 station dimension tracking name, location and capacity."""
    table = OverwriteTable(
        create_scratch_folder(spark, "directory"), timeline.STATION_VERSIONS_SCHEMA
    )
    table.replace(timeline.build_station_versions(Capture(spark, data_dir).snapshots()))
    return table.read()


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy quantiles per station to identify undersized or oversized stations."""
    return sketches.occupancy_quantiles(Capture(spark, data_dir).snapshots())


def approx_report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of station report age at collection time."""
    return sketches.report_age(Capture(spark, data_dir).snapshots())


def approx_weekly_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct empty stations per day and week."""
    table = OverwriteTable(
        create_scratch_folder(spark, "sketches"), sketches.EMPTY_STATION_SKETCHES_SCHEMA
    )
    table.replace(sketches.empty_station_sketches(Capture(spark, data_dir).snapshots()))
    return sketches.trailing_empty_stations(table.read())


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's hot message keys, with approximate counts."""
    return sketches.find_heavy_hitters(Capture(spark, data_dir).messages())
