"""Snapshot history audits: gaps, stale feeds, inconsistent rows, load lag and state drift."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    HOUR,
    MINUTE,
    day_start,
    hour_start,
    interval_no,
    micros,
    micros_between,
    seconds_between,
    to_seconds,
)
from docklens.operators.frames import explode_range, union_by_name, total
from docklens.operators.keyed import get_latest_snapshots
from docklens.operators.scans import compute_cumulative_counts
from docklens.operators.series import with_following_aggregates, runs, with_slices
from docklens.schemas import PAYLOAD_FIELDS


def _collection_bounds_by_interval(
    snapshots: DataFrame, group_cols: list[str], width: timedelta
) -> DataFrame:
    """Return the first and last collection time per group and non-empty time interval.

    A gap longer than ``width`` cannot fit inside one interval, so these bounds are enough to find
    all such gaps. The row count per group is bounded by the time range, not the snapshot count.
    """
    return snapshots.groupBy(*group_cols, interval_no("collected_at", width)).agg(
        F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at")
    )


def collection_gaps(
    snapshots: DataFrame,
    min_gap: timedelta = 90 * MINUTE,
    min_blackout: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find gaps in each station's history and their overlap with network-wide blackouts."""
    start, end = F.col("gap_start"), F.col("gap_end")
    station_window = Window.partitionBy("station_code").orderBy("first_at")
    gaps = (
        _collection_bounds_by_interval(snapshots, ["station_code"], min_gap)
        .select(
            "station_code",
            F.lag("last_at").over(station_window).alias("gap_start"),
            F.col("first_at").alias("gap_end"),
        )
        .filter(micros_between(start, end) > micros(min_gap))
    )

    # Binned range join: match each gap to the network's bounds on the few time bins it overlaps.
    bin_width = 8 * min_blackout
    network_bounds = _collection_bounds_by_interval(snapshots, [], min_blackout).select(
        interval_no("first_at", bin_width).alias("block_no"), "first_at", "last_at"
    )
    gap_window = Window.partitionBy("station_code", start).orderBy("first_at")
    network_gap_micros = F.col("silence")
    blackout_micros = F.when(
        network_gap_micros > micros(min_blackout), network_gap_micros
    ).otherwise(0)
    return (
        explode_range(
            gaps, "block_no", interval_no(start, bin_width), interval_no(end, bin_width)
        )
        .join(network_bounds, "block_no")
        .filter((F.col("last_at") >= start) & (F.col("first_at") <= end))
        .withColumn(
            "silence", micros_between(F.lag("last_at").over(gap_window), "first_at")
        )
        .groupBy(*gaps.columns)
        .agg(
            seconds_between(start, end).alias("gap_seconds"),
            to_seconds(F.sum(blackout_micros)).alias("blackout_seconds"),
        )
    )


def frozen_stations(
    snapshots: DataFrame, min_duration: timedelta = 6 * HOUR
) -> DataFrame:
    """Find periods in which a station was still collected but ``last_reported`` did not change."""
    stale_runs = runs(
        with_slices(snapshots).filter(F.col("last_reported").isNotNull()),
        ["last_reported"],
        wanted=micros_between("first_at", "last_at") >= micros(min_duration),
        least_bikes=(F.min, "bikes_available"),
        most_bikes=(F.max, "bikes_available"),
        least_docks=(F.min, "docks_available"),
        most_docks=(F.max, "docks_available"),
    )
    counts_changed = (F.col("least_bikes") < F.col("most_bikes")) | (
        F.col("least_docks") < F.col("most_docks")
    )
    return stale_runs.select(
        "station_code",
        F.col("first_at").alias("frozen_from"),
        F.col("last_at").alias("frozen_until"),
        "last_reported",
        "snapshots",
        counts_changed.alias("counts_changed"),
        F.isnull("next_at").alias("still_frozen"),
    )


def coherence_rules() -> dict[str, Column]:
    """Return the failure condition of each consistency rule not enforced by table constraints."""
    bikes = F.col("bikes_available")
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_open = F.col("is_renting") | F.col("is_returning")
    at_origin = (latitude == 0) & (longitude == 0)
    return {
        "bikes_exceed_capacity": station.is_incoherent(),
        "types_mismatch": F.col("mechanical_bikes") + F.col("electric_bikes") != bikes,
        "slots_exceed_capacity": station.unusable_docks() < 0,
        "open_but_uninstalled": is_open & station.is_uninstalled(),
        "reported_in_future": F.col("last_reported") > F.col("collected_at"),
        "missing_position": latitude.isNull() | longitude.isNull() | at_origin,
    }


def check_coherence(snapshots: DataFrame) -> DataFrame:
    """Count failing snapshots and stations per day and rule, checking all rules in one pass."""
    rules = coherence_rules()
    collected_at = F.col("collected_at")
    per_station = snapshots.groupBy(
        day_start().alias("day_bucket"), "station_code"
    ).agg(
        F.count("*").alias("checked_rows"),
        *[F.count_if(fails).alias(name) for name, fails in rules.items()],
        *[
            F.min(F.when(fails, collected_at)).alias(f"{name}_at")
            for name, fails in rules.items()
        ],
    )
    rule_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.sum("checked_rows").alias("checked_rows"),
            F.sum(name).alias("failed_rows"),
            F.count(f"{name}_at").alias("failed_stations"),
            F.min(f"{name}_at").alias("first_failed_at"),
        )
        for name in rules
    ]
    per_day = per_station.groupBy("day_bucket").agg(
        F.array(*rule_results).alias("findings")
    )
    return per_day.select("day_bucket", F.inline("findings"))


def compute_load_lag(
    snapshots: DataFrame, lag_threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute exact load lag percentiles and out-of-order row counts per collection hour.

    A row is out of order if a later snapshot of its station was loaded before it. Percentiles use
    cumulative counts of the distinct lags, so a high-volume hour is never sorted in one task.
    """
    lag_micros = micros_between("collected_at", "inserted_at")
    lags = snapshots.select(hour_start().alias("hour_bucket"), lag_micros.alias("lag"))
    lag, row_count = F.col("lag"), F.col("equal")
    cumulative_counts = compute_cumulative_counts(lags, ["hour_bucket"], "lag")
    hourly_counts = cumulative_counts.groupBy("hour_bucket").agg(
        F.sum(row_count).alias("size")
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("below") + row_count) * 100 >= F.col(
            "size"
        ) * percent
        return to_seconds(F.min(F.when(reaches_percentile, lag)))

    out_of_order = (
        with_following_aggregates(
            with_slices(snapshots), first_later_load=(F.min, "inserted_at")
        )
        .filter(F.col("first_later_load") < F.col("inserted_at"))
        .select(hour_start().alias("hour_bucket"), F.lit(1).alias("out_of_order"))
    )
    return (
        union_by_name(
            cumulative_counts.join(hourly_counts, "hour_bucket"), out_of_order
        )
        .groupBy("hour_bucket")
        .agg(
            F.sum(row_count).alias("snapshots"),
            percentile(50).alias("median_lag_seconds"),
            percentile(95).alias("p95_lag_seconds"),
            to_seconds(F.max(lag)).alias("max_lag_seconds"),
            F.sum(F.when(lag > micros(lag_threshold), row_count).otherwise(0)).alias(
                "over_ten_minutes"
            ),
            total("out_of_order"),
        )
    )


def reconcile_latest(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile each station's latest state with its most recent snapshot in the history."""

    def select_payload(df: DataFrame, source_name: str) -> DataFrame:
        return df.select(
            "station_code",
            F.col("collected_at").alias(f"{source_name}_collected_at"),
            F.struct(*PAYLOAD_FIELDS).alias(source_name),
        )

    state_at = F.col("state_collected_at")
    history_at = F.col("history_collected_at")
    match_status = (
        F.when(F.isnull("state"), "missing_in_state")
        .when(F.isnull("history"), "missing_in_history")
        .when(state_at.isNull(), "undated")
        .when(state_at < history_at, "behind")
        .when(state_at > history_at, "ahead")
        .when(F.col("state") != F.col("history"), "differs")
        .otherwise("same")
    )
    history = select_payload(get_latest_snapshots(snapshots), "history")
    return (
        select_payload(state, "state")
        .join(history, "station_code", "full")
        .select("station_code", state_at, history_at, match_status.alias("verdict"))
    )
