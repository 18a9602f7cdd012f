"""Bike flows inferred from the deltas between consecutive snapshots.

A rental and a return between the same two snapshots cancel out, so the counts are lower bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.patterns import hourly_means
from docklens.functions import station
from docklens.functions.clock import day_start, hour_start
from docklens.operators.frames import total
from docklens.operators.series import (
    with_following_aggregates,
    steps,
    with_previous,
    with_slices,
)
from docklens.operators.sizing import spread
from docklens.schemas import SNAPSHOT_KEY
from docklens.sources.scratch import materialize

# Minimum bike count change between consecutive snapshots attributed to a truck instead of riders.
REBALANCING_MIN_JUMP = 10


def count_decrease(col_name: str) -> Column:
    """Return the decrease in a count since the previous snapshot, or 0 if it did not decrease."""
    return F.greatest(F.col(f"previous_{col_name}") - F.col(col_name), F.lit(0))


def count_increase(col_name: str) -> Column:
    return F.greatest(F.col(col_name) - F.col(f"previous_{col_name}"), F.lit(0))


def hourly_flows(snapshots: DataFrame) -> DataFrame:
    """Count bikes taken and returned per station and hour.

    Each delta is assigned to the hour of its later snapshot. Deltas are pre-aggregated per time
    slice, reusing the existing partitioning, before the final aggregation.
    """
    aggregations = {
        "step_count": F.count("*"),
        "bikes_taken": F.sum(count_decrease("bikes_available")),
        "bikes_returned": F.sum(count_increase("bikes_available")),
    }
    slice_totals = (
        steps(with_slices(snapshots), ["bikes_available"])
        .groupBy("station_code", "slice_no", hour_start().alias("hour_bucket"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return (
        spread(slice_totals, snapshots.count(), "station_code", "hour_bucket")
        .groupBy("station_code", "hour_bucket")
        .agg(*map(total, aggregations))
        .withColumn("net_change", F.col("bikes_returned") - F.col("bikes_taken"))
    )


def bikes_in_circulation(snapshots: DataFrame) -> DataFrame:
    """Compute docked bikes per hour and estimate bikes in use relative to the day's quietest hour.

    The estimate sums each station's deltas between consecutive observed hours of the same day. A
    station's count thus carries forward over reporting gaps, and a new station has a delta of 0.
    """
    day = day_start("hour_bucket")
    mean_bikes = F.col("mean_bikes")
    level = F.col("level")
    prev_bikes = F.lag(mean_bikes).over(
        Window.partitionBy("station_code", day).orderBy("hour_bucket")
    )
    return (
        hourly_means(snapshots)
        .withColumn("change", mean_bikes - F.coalesce(prev_bikes, mean_bikes))
        .groupBy("hour_bucket")
        .agg(
            F.count("*").alias("stations"),
            F.sum(mean_bikes).alias("docked_bikes"),
            F.sum("change").alias("change"),
        )
        .withColumn(
            "level",
            F.sum("change").over(Window.partitionBy(day).orderBy("hour_bucket")),
        )
        .withColumn("bikes_in_use", F.max(level).over(Window.partitionBy(day)) - level)
        .drop("change", "level")
    )


def rebalancing_events(
    snapshots: DataFrame, min_jump: int = REBALANCING_MIN_JUMP
) -> DataFrame:
    """Detect likely truck visits and the next shortage of the type each was meant to prevent."""
    flagged = with_slices(snapshots).withColumn(
        "is_incoherent", station.is_incoherent()
    )
    bikes_before = F.col("previous_bikes_available")
    bikes_after = F.col("bikes_available")
    is_coherent = ~F.col("is_incoherent") & ~F.col("previous_is_incoherent")
    is_visit = (F.abs(bikes_after - bikes_before) >= min_jump) & is_coherent

    lagged = with_previous(flagged, ["bikes_available", "is_incoherent"])
    events = lagged.filter(
        is_visit | station.is_empty() | station.is_saturated()
    ).select(
        *SNAPSHOT_KEY,
        "slice_no",
        bikes_before,
        bikes_after,
        "docks_available",
        is_visit.alias("is_visit"),
    )
    with_next_shortage = with_following_aggregates(
        materialize(events),
        next_empty_at=(F.min, F.when(station.is_empty(), F.col("collected_at"))),
        next_saturated_at=(
            F.min,
            F.when(station.is_saturated(), F.col("collected_at")),
        ),
    )
    is_delivery = bikes_after > bikes_before
    return with_next_shortage.filter("is_visit").select(
        "station_code",
        "collected_at",
        F.when(is_delivery, "delivery").otherwise("removal").alias("kind"),
        bikes_before.alias("bikes_before"),
        bikes_after.alias("bikes_after"),
        F.when(is_delivery, F.col("next_empty_at"))
        .otherwise(F.col("next_saturated_at"))
        .alias("next_shortage_at"),
    )


def compute_electric_preference(snapshots: DataFrame) -> DataFrame:
    """Compute the daily ratio of electric bikes taken to the number expected under random choice.

    Only includes intervals that start with the station open for rental and both types available.
    """
    flagged = with_slices(snapshots).withColumn("is_open", station.is_open_for_rental())
    mechanical = F.col("previous_mechanical_bikes")
    electric = F.col("previous_electric_bikes")
    bikes_taken = count_decrease("mechanical_bikes") + count_decrease("electric_bikes")
    return (
        steps(flagged, ["mechanical_bikes", "electric_bikes", "is_open"])
        .filter(
            F.col("previous_is_open")
            & (mechanical > 0)
            & (electric > 0)
            & (bikes_taken > 0)
        )
        .groupBy(day_start().alias("day_bucket"))
        .agg(
            F.sum(count_decrease("mechanical_bikes")).alias("mechanical_taken"),
            F.sum(count_decrease("electric_bikes")).alias("electric_taken"),
            F.sum(bikes_taken * (electric / (mechanical + electric))).alias(
                "expected_electric"
            ),
        )
        .withColumn("preference", F.col("electric_taken") / F.col("expected_electric"))
    )
