"""Recurring availability patterns and anomaly detection.

Each analysis first aggregates snapshots to hourly or daily grain, so the window partition size
per station is bounded by the date range regardless of reporting frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    HOUR,
    NETWORK_ZONE,
    day_start,
    day_type,
    hour_of_day,
    hour_start,
    interval_no,
    is_weekend,
    interval_start_from_index,
    to_local_time,
)
from docklens.functions.rounding import exceeds_threshold
from docklens.operators.frames import union_by_name, total


def hourly_means(snapshots: DataFrame) -> DataFrame:
    """Compute unrounded ``mean_bikes`` per station and observed hour."""
    return snapshots.groupBy("station_code", hour_start().alias("hour_bucket")).agg(
        F.avg("bikes_available").alias("mean_bikes")
    )


def daily_means(snapshots: DataFrame) -> DataFrame:
    """Compute unrounded ``mean_bikes`` and ``empty_share`` per station and observed day."""
    return snapshots.groupBy("station_code", day_start().alias("day_bucket")).agg(
        F.avg("bikes_available").alias("mean_bikes"),
        F.avg(station.is_empty().cast("int")).alias("empty_share"),
    )


def peak_hours(snapshots: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Find each station's fullest and emptiest local hour, for weekdays and weekends."""
    localized = snapshots.withColumn(
        "local_time", to_local_time("collected_at", time_zone)
    )
    bikes, hour = F.col("bikes"), F.col("hour")
    return (
        localized.groupBy(
            "station_code",
            is_weekend("local_time").alias("is_weekend"),
            hour_of_day("local_time").alias("hour"),
        )
        .agg(F.avg("bikes_available").alias("bikes"))
        .groupBy("station_code", day_type("is_weekend").alias("day_type"))
        .agg(
            F.min_by(hour, F.struct(-bikes, hour)).alias("fullest_hour"),
            F.max(bikes).alias("fullest_bikes"),
            F.min_by(hour, F.struct(bikes, hour)).alias("emptiest_hour"),
            F.min(bikes).alias("emptiest_bikes"),
            F.count("*").cast("int").alias("hours_seen"),
        )
    )


def rolling_availability(snapshots: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute availability over the trailing ``window_hours`` per station and observed hour."""
    totals = snapshots.groupBy(
        "station_code", interval_no("collected_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("snapshots"),
        F.sum("bikes_available").alias("bikes"),
        F.min("bikes_available").alias("least"),
        F.max("bikes_available").alias("most"),
        F.count_if(station.is_empty()).alias("empty"),
        F.count_if(station.is_saturated()).alias("saturated"),
    )
    rolling_window = (
        Window.partitionBy("station_code")
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    snapshot_count = F.sum("snapshots").over(rolling_window)
    return totals.select(
        "station_code",
        interval_start_from_index("hour", HOUR).alias("hour_bucket"),
        snapshot_count.alias("snapshots"),
        F.count("*").over(rolling_window).cast("int").alias("hours_with_data"),
        (F.sum("bikes").over(rolling_window) / snapshot_count).alias("mean_bikes"),
        F.min("least").over(rolling_window).alias("min_bikes"),
        F.max("most").over(rolling_window).alias("max_bikes"),
        (F.sum("empty").over(rolling_window) / snapshot_count).alias("empty_share"),
        (F.sum("saturated").over(rolling_window) / snapshot_count).alias(
            "saturated_share"
        ),
    )


def week_over_week(snapshots: DataFrame) -> DataFrame:
    """Compare each station's daily metrics with those exactly one week earlier, if available."""
    day_window = Window.partitionBy("station_code").orderBy(
        interval_no("day_bucket", DAY)
    )
    prev_week_window = day_window.rangeBetween(-7, -7)
    current_mean = F.col("mean_bikes")
    prev_mean = F.col("earlier_mean_bikes")
    return (
        daily_means(snapshots)
        .withColumns(
            {
                f"earlier_{name}": F.max(name).over(prev_week_window)
                for name in ["mean_bikes", "empty_share"]
            }
        )
        .withColumn(
            "change_pct", F.try_divide(100 * (current_mean - prev_mean), prev_mean)
        )
    )


def availability_cube(snapshots: DataFrame) -> DataFrame:
    """Aggregate availability by day, hour of day and status, with all subtotals (null = "all").

    Distinct station counts are not additive, and a plain cube would shuffle each station-hour
    eight times. Instead, each station's hours are packed into a 24-bit mask and unpacked after
    the shuffle.
    """
    dimensions = ["day_bucket", "hour_of_day", "station_status"]
    measures = ["snapshots", "empty_count", "saturated_count", "bikes"]
    facts = snapshots.withColumns(
        dict(
            zip(
                dimensions,
                [day_start(), hour_of_day(), station.station_status()],
                strict=True,
            )
        )
    )
    additive_totals = (
        facts.groupBy(*dimensions)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(station.is_empty()).alias("empty_count"),
            F.count_if(station.is_saturated()).alias("saturated_count"),
            F.sum("bikes_available").alias("bikes"),
        )
        .cube(*dimensions)
        .agg(*map(total, measures))
    )
    hour = F.col("hour_of_day")
    station_counts = (
        facts.groupBy("station_code", "day_bucket", "station_status")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"))
        .groupingSets(
            [
                ["station_code", *group_cols]
                for group_cols in [
                    [],
                    ["day_bucket"],
                    ["station_status"],
                    dimensions[::2],
                ]
            ],
            "station_code",
            "day_bucket",
            "station_status",
        )
        .agg(F.bit_or("hours").alias("hours"))
        .withColumn("hour_of_day", F.explode(F.lit([None, *range(24)])))
        .filter(hour.isNull() | (F.bit_get("hours", hour) == 1))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("stations"))
    )
    return (
        union_by_name(additive_totals, station_counts)
        .groupBy(*dimensions)
        .agg(
            *map(total, ["snapshots", "stations", "empty_count", "saturated_count"]),
            (F.sum("bikes") / F.sum("snapshots")).alias("mean_bikes"),
        )
    )


def anomalous_days(
    snapshots: DataFrame, max_score: float = 5, min_days: int = 5
) -> DataFrame:
    """Detect outlier days per station and day type using the median absolute deviation (MAD)."""
    baseline_window = Window.partitionBy("station_code", "day_type")
    deviation = F.col("mean_bikes") - F.col("usual_bikes")
    clamped_mad = F.greatest(
        F.median(F.abs(deviation)).over(baseline_window), F.lit(1.0)
    )
    return (
        daily_means(snapshots)
        .withColumn("day_type", day_type(is_weekend("day_bucket")))
        .withColumns(
            {
                "usual_bikes": F.median("mean_bikes").over(baseline_window),
                "days": F.count("*").over(baseline_window),
            }
        )
        .withColumn("score", deviation / clamped_mad)
        .filter((F.col("days") >= min_days) & exceeds_threshold("score", max_score))
        .select(
            "station_code",
            "day_bucket",
            "day_type",
            "mean_bikes",
            "usual_bikes",
            "score",
        )
    )
