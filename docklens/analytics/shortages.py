"""Timing, duration and frequency of station shortages (empty or saturated) and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    MICROSECOND,
    interval_no,
    micros,
    micros_between,
    shift,
    interval_start_from_index,
    to_seconds,
    utc_date,
)
from docklens.operators.series import (
    MAX_GAP,
    runs,
    steady_runs,
    steps,
    with_previous,
    with_slices,
)


def shortage_episodes(snapshots: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Sessionize consecutive empty or saturated snapshots into episodes with recovery times.

    A reporting gap longer than ``max_gap`` ends the episode and leaves ``recovered_at`` null.
    """
    shortage_conditions = {
        "empty": station.is_empty(),
        "saturated": station.is_saturated(),
    }
    shortage_flags = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("is_short"),
            F.col(f"previous_{kind}").alias("was_short"),
        )
        for kind in shortage_conditions
    ]
    # Only an episode's own snapshots and the first one after it are needed; filter out the rest.
    episode_snapshots = (
        with_previous(
            with_slices(snapshots).withColumns(shortage_conditions),
            list(shortage_conditions),
            max_gap,
        )
        .select(
            "station_code",
            "collected_at",
            "slice_no",
            F.inline(F.array(*shortage_flags)),
        )
        .filter(F.col("is_short") | F.col("was_short"))
    )
    episodes = runs(
        episode_snapshots,
        ["is_short"],
        group=["station_code", "kind"],
        max_gap=max_gap,
        wanted=F.col("is_short"),
    )
    is_recovery_observed = micros_between("last_at", "next_at") <= micros(max_gap)
    return episodes.select(
        "station_code",
        "kind",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_seen_at"),
        "snapshots",
        F.when(is_recovery_observed, F.col("next_at")).alias("recovered_at"),
    )


def outage_reliability(snapshots: DataFrame) -> DataFrame:
    """Compute each station's outage count, repair times and mean uptime between outages."""
    is_up = F.col("is_installed")
    duration = micros_between("first_at", "next_at")
    repair_time = F.when(~is_up, duration)
    uptime = F.when(is_up, duration)
    # Exclude the period before a station's first outage, since it does not follow a repair.
    initial_uptime = F.min_by(uptime, "first_at")
    mean_uptime = F.try_divide(
        F.sum(uptime) - F.coalesce(initial_uptime, F.lit(0)),
        F.count(uptime) - initial_uptime.isNotNull().cast("int"),
    )
    return (
        steady_runs(with_slices(snapshots), ["is_installed"])
        .groupBy("station_code")
        .agg(
            F.count_if(~is_up).alias("outages"),
            F.max_by(~is_up, "first_at").alias("down_now"),
            to_seconds(F.avg(repair_time)).alias("mean_repair_seconds"),
            to_seconds(F.max(repair_time)).alias("longest_repair_seconds"),
            to_seconds(mean_uptime).alias("mean_uptime_seconds"),
        )
    )


def time_weighted_availability(
    snapshots: DataFrame, max_age: timedelta = MAX_GAP
) -> DataFrame:
    """Compute time spent in each state per station and day, regardless of reporting frequency.

    A snapshot is valid until the next one, capped at ``max_age``. The latest has zero duration.
    """
    state_cols = ["bikes_available", "docks_available", "is_installed"]
    intervals = steps(with_slices(snapshots), state_cols, max_gap=None).select(
        "station_code",
        *[F.col(f"previous_{name}").alias(name) for name in state_cols],
        F.col("previous_collected_at").alias("start"),
        F.least("collected_at", shift("previous_collected_at", max_age)).alias("until"),
    )
    day_indices = F.sequence(
        interval_no("start", DAY), interval_no(shift("until", -MICROSECOND), DAY)
    )
    day = interval_start_from_index("day_no", DAY)
    overlap_micros = micros_between(
        F.greatest("start", day), F.least("until", shift(day, DAY))
    )
    daily_intervals = intervals.withColumn("day_no", F.explode(day_indices)).withColumn(
        "span", overlap_micros
    )

    def sum_seconds_if(condition: Column) -> Column:
        return to_seconds(F.sum(F.when(condition, F.col("span")).otherwise(0)))

    return daily_intervals.groupBy("station_code", day.alias("day_bucket")).agg(
        to_seconds(F.sum("span")).alias("covered_seconds"),
        sum_seconds_if(station.is_empty()).alias("empty_seconds"),
        sum_seconds_if(station.is_saturated()).alias("saturated_seconds"),
        sum_seconds_if(station.is_uninstalled()).alias("out_of_service_seconds"),
        (F.sum(F.col("span") * F.col("bikes_available")) / F.sum("span")).alias(
            "mean_bikes"
        ),
    )


def chronic_shortage_streaks(
    snapshots: DataFrame, min_empty_share: float = 0.25, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days on which a station was often empty while open for rental."""
    shortage_days = (
        snapshots.filter(station.is_open_for_rental())
        .groupBy("station_code", utc_date().alias("day"))
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(station.is_empty()).alias("empty"),
        )
        .filter(F.col("empty") >= F.col("snapshots") * min_empty_share)
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("station_code").orderBy("day"))
    return (
        shortage_days.withColumn("streak", F.unix_date("day") - row_number)
        .groupBy("station_code", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("snapshots").alias("snapshots"),
            F.sum("empty").alias("empty_snapshots"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )
