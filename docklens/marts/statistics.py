"""Hourly and daily statistics per station code and name.

Both are derived from exact integer totals. Unlike rounded means, totals can be re-aggregated, so
a single pass over the snapshots produces both tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.functions import reusable, station
from docklens.functions.clock import day_start, hour_start
from docklens.functions.rounding import rounded_ratio
from docklens.operators.frames import union_by_name, total
from docklens.schemas import (
    BIKE_COUNT_FIELDS,
    DAILY_STATS_SCHEMA,
    HOURLY_STATS_SCHEMA,
    HOURLY_TOTALS_SCHEMA,
    INT,
    LONG,
    MEAN_DECIMAL,
    RATE_DECIMAL,
)

STATION_GROUP_COLUMNS = ["station_code", "station_name"]

_AVERAGED_COLUMNS = [*BIKE_COUNT_FIELDS, "docks_available"]


def hourly_totals(snapshots: DataFrame) -> DataFrame:
    """Return ``hourly_stats`` along with the exact sums used to compute the means."""
    return _with_means(
        _aggregate_totals(snapshots, hour_start().alias("hour_bucket")),
        HOURLY_TOTALS_SCHEMA,
    )


def hourly_stats(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots by UTC hour, station code and name. A rename produces a second row."""
    return hourly_totals(snapshots).select(*HOURLY_STATS_SCHEMA.names)


def daily_stats(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots by UTC day, station code and name, weighting each snapshot equally."""
    return _with_means(
        _aggregate_totals(snapshots, day_start().alias("day_bucket")),
        DAILY_STATS_SCHEMA,
    )


def daily_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``hourly_totals`` into the same rows that ``daily_stats`` returns."""
    agg_overrides = {
        "min_bikes_available": F.min,
        "max_bikes_available": F.max,
        "capacity": F.max,
    }
    measures = [
        field.name for field in HOURLY_TOTALS_SCHEMA if field.dataType in (INT, LONG)
    ]
    daily_totals = totals.groupBy(
        day_start("hour_bucket").alias("day_bucket"), *STATION_GROUP_COLUMNS
    ).agg(*[agg_overrides.get(name, F.sum)(name).alias(name) for name in measures])
    return _with_means(daily_totals, DAILY_STATS_SCHEMA)


def daily_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily rows that gained snapshots in a refresh, with their previous values."""
    key_columns = ["day_bucket", *STATION_GROUP_COLUMNS]
    after_columns = ["snapshot_count", "empty_count", "avg_bikes_available"]
    before_columns = [
        F.col("snapshot_count").alias("snapshot_count_before"),
        F.col("avg_bikes_available").alias("avg_bikes_before"),
    ]
    return (
        union_by_name(
            before.select(*key_columns, *before_columns),
            after.select(*key_columns, *after_columns),
        )
        .groupBy(*key_columns)
        .agg(
            total("snapshot_count_before"),
            *[F.max(name).alias(name) for name in ["avg_bikes_before", *after_columns]],
        )
        .filter(F.col("snapshot_count") > F.col("snapshot_count_before"))
    )


@reusable
def mean_occupancy(units: str, count: str) -> Column:
    """Return the rounded mean of ``count`` occupancies that sum to ``units`` ten-thousandths."""
    return rounded_ratio(units, F.col(count) * station.OCCUPANCY_SCALE, 4).cast(
        RATE_DECIMAL
    )


@reusable
def mean_count(summed: str, count: str) -> Column:
    return rounded_ratio(summed, count, 2).cast(MEAN_DECIMAL)


def _aggregate_totals(snapshots: DataFrame, bucket: Column) -> DataFrame:
    with_occupancy = snapshots.withColumn("occupancy_units", station.occupancy_units())
    return with_occupancy.groupBy(bucket, *STATION_GROUP_COLUMNS).agg(
        *_aggregate_expressions()
    )


@reusable
def _aggregate_expressions() -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in [*_AVERAGED_COLUMNS, "occupancy_units"]],
        F.count("occupancy_units").alias("rated_count"),
        F.min("bikes_available").alias("min_bikes_available"),
        F.max("bikes_available").alias("max_bikes_available"),
        F.count("*").alias("snapshot_count"),
        F.count_if(station.is_saturated()).alias("saturated_count"),
        F.count_if(station.is_empty()).alias("empty_count"),
        F.max("capacity").alias("capacity"),
    ]


def _with_means(totals: DataFrame, output_schema: StructType) -> DataFrame:
    means = {
        f"avg_{name}": mean_count(name, "snapshot_count") for name in _AVERAGED_COLUMNS
    }
    means["avg_occupancy_rate"] = mean_occupancy("occupancy_units", "rated_count")
    return totals.withColumns(means).select(*output_schema.names)
