"""Point-in-time views: resampled series, state as of past cycles, and station version history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    MICROSECOND,
    MINUTE,
    interval_no,
    micros,
    micros_between,
    shift,
    interval_start_from_index,
)
from docklens.operators.frames import explode_range, union_by_name, total
from docklens.operators.keyed import newest
from docklens.operators.run_log import RunLog
from docklens.operators.scans import with_preceding_aggregates
from docklens.operators.series import MAX_GAP, steady_runs, with_slices
from docklens.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, schema
from docklens.sources.scratch import materialize

STATION_VERSIONS_SCHEMA = schema(
    station_code=STRING,
    version_no=INT,
    station_name=STRING,
    capacity=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    snapshots=LONG,
)


def resample(
    snapshots: DataFrame,
    interval: timedelta = 15 * MINUTE,
    max_age: timedelta = MAX_GAP,
) -> DataFrame:
    """Resample each station's history to a fixed interval, forward-filling the latest snapshot.

    If that snapshot is older than ``max_age``, the row is kept with null counts.
    """
    count_cols = ["bikes_available", "electric_bikes", "docks_available"]
    first_slot = (interval_no(shift("collected_at", -MICROSECOND), interval) + 1).alias(
        "first_mark"
    )
    next_slot = F.lead("first_mark").over(
        Window.partitionBy("station_code").orderBy("first_mark")
    )
    slot_ranges = (
        snapshots.groupBy("station_code", first_slot)
        .agg(F.max("collected_at").alias("source_at"), *map(newest, count_cols))
        .withColumn(
            "last_mark", F.coalesce(next_slot - 1, interval_no("source_at", interval))
        )
    )
    slot_at = interval_start_from_index("mark", interval)
    is_recent = micros_between("source_at", slot_at) <= micros(max_age)
    return explode_range(
        slot_ranges, "mark", F.col("first_mark"), F.col("last_mark")
    ).select(
        "station_code",
        slot_at.alias("slot_at"),
        "source_at",
        *[F.when(is_recent, F.col(name)).alias(name) for name in count_cols],
    )


def state_as_of_runs(
    snapshots: DataFrame,
    cycle_runs: DataFrame,
    freshness_threshold: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Compute network totals from the latest warehouse state as of each logged cycle.

    Each snapshot is assigned to the first run at or after its load time, so the history is scanned
    once and rows loaded before the first run are reduced to one per station before the shuffle.
    """
    run_log = RunLog(cycle_runs)
    state_cols = ["collected_at", "bikes_available", "docks_available"]
    loaded = snapshots.filter(F.col("inserted_at") <= run_log.last_run_at)
    cumulative_window = Window.partitionBy("station_code").orderBy("run_no")
    changes = (
        run_log.with_next_run(loaded, F.col("inserted_at"), "run_no")
        .groupBy("station_code", "run_no")
        .agg(*map(newest, state_cols))
        .select(
            "station_code",
            "run_no",
            F.max(F.struct(*state_cols)).over(cumulative_window).alias("known"),
        )
        .select("station_code", "run_no", "known.*")
    )
    state_by_run = run_log.with_run_time(
        run_log.hold_until_next_change(changes, ["station_code"]), "run_at"
    )
    metrics = {
        "known_stations": F.lit(1),
        "fresh_stations": F.col("collected_at")
        >= shift("run_at", -freshness_threshold),
        "empty_stations": station.is_empty(),
        "saturated_stations": station.is_saturated(),
        "total_bikes": F.col("bikes_available"),
        "total_docks": F.col("docks_available"),
    }
    station_metrics = state_by_run.select(
        "run_at", *[expr.cast("int").alias(name) for name, expr in metrics.items()]
    )
    return (
        union_by_name(station_metrics, run_log.runs.select("run_at"))
        .groupBy("run_at")
        .agg(*map(total, metrics))
    )


def build_station_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension, versioned on name, location or capacity changes."""
    tracked_cols = ["station_name", "capacity", "latitude", "longitude"]
    versions = materialize(steady_runs(with_slices(snapshots), tracked_cols))
    numbered_versions = with_preceding_aggregates(
        versions,
        ["station_code"],
        F.col("first_at"),
        F.col("slice_no"),
        earlier=(F.sum, F.lit(1)),
    )
    return numbered_versions.withColumns(
        {
            "version_no": (F.coalesce("earlier", F.lit(0)) + 1).cast("int"),
            "valid_from": F.col("first_at"),
            "valid_to": F.col("next_at"),
        }
    ).select(*STATION_VERSIONS_SCHEMA.names)
