"""Monitors that aggregate readings over event-time windows. Late data can update any window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    interval_no,
    interval_start,
    micros,
    interval_start_from_index,
)
from docklens.marts.quality import warn_if
from docklens.marts.statistics import hourly_stats
from docklens.operators.frames import create_literal_df, total
from docklens.operators.keyed import newest
from docklens.schemas import (
    COUNT_FIELDS,
    HOURLY_STATS_SCHEMA,
    TIMESTAMP,
    LONG,
    STRING,
    schema,
)
from docklens.sources.touched import Touched, recompute_groups
from docklens.streaming.monitor import Monitor, recorded

SLIDE_DURATION = 5 * MINUTE

_STEPS_PER_DAY = DAY // SLIDE_DURATION

OVERVIEW_SCHEMA = schema(
    window_start=TIMESTAMP,
    stations=LONG,
    out_of_service=LONG,
    empty_stations=LONG,
    saturated_stations=LONG,
    total_bikes=LONG,
    total_electric=LONG,
    total_docks=LONG,
)
STEP_COUNTS_SCHEMA = schema(step_start=TIMESTAMP, readings=LONG, incoherent=LONG)
QUALITY_STATUS_SCHEMA = schema(
    window_start=TIMESTAMP,
    readings=LONG,
    incoherent=LONG,
    coherence_status=STRING,
    freshness_status=STRING,
)


def window_overview(
    readings: DataFrame, width: timedelta = SLIDE_DURATION
) -> DataFrame:
    """Compute network totals per window from each station's latest reading in that window."""
    fields = ["is_installed", "bikes_available", "electric_bikes", "docks_available"]
    window_start = interval_start("collected_at", width).alias("window_start")
    return (
        readings.groupBy(window_start, "station_code")
        .agg(*map(newest, fields))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(station.is_uninstalled()).alias("out_of_service"),
            F.count_if(station.is_empty()).alias("empty_stations"),
            F.count_if(station.is_saturated()).alias("saturated_stations"),
            F.sum("bikes_available").alias("total_bikes"),
            F.sum("electric_bikes").alias("total_electric"),
            F.sum("docks_available").alias("total_docks"),
        )
    )


def step_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        interval_start("collected_at", SLIDE_DURATION).alias("step_start")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(station.is_incoherent()).alias("incoherent"),
    )


def compute_sliding_quality_status(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the quality status of each two-step window in ``window_no``, including empty ones.

    ``counts`` has one row per step, so cost scales with the time range, not the number of readings.
    """
    step_no = interval_no("step_start", SLIDE_DURATION)
    windowed_counts = counts.withColumn(
        "window_no", F.explode(F.array(step_no - 1, step_no))
    )
    return (
        windows.join(windowed_counts, "window_no", "left")
        .groupBy(
            interval_start_from_index("window_no", SLIDE_DURATION).alias("window_start")
        )
        .agg(total("readings"), total("incoherent"))
        .withColumn("coherence_status", warn_if(F.col("incoherent") > 0))
        .withColumn("freshness_status", warn_if(F.col("readings") == 0))
    )


class HourlyStatsMonitor(Monitor):
    """Maintains hourly statistics for every station."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = self._ledger("station_name", *COUNT_FIELDS)
        self.hourly = self._dated_table(
            "hourly_stats",
            HOURLY_STATS_SCHEMA,
            "hour_bucket",
            ["station_code", "hour_bucket"],
        )

    def process(self, batch: DataFrame) -> None:
        with recorded(self.ledger, batch) as affected:
            station_hours = affected.per(HOUR, "station_code")
            recompute_groups(
                self.hourly,
                station_hours,
                lambda scope: hourly_stats(scope.inside(self.ledger)),
            )

    def result(self) -> DataFrame:
        return self.hourly.read().select(*HOURLY_STATS_SCHEMA.names)


class NetworkOverviewMonitor(Monitor):
    """Maintains network totals per five-minute window."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = self._ledger(
            "is_installed", "bikes_available", "electric_bikes", "docks_available"
        )
        self.overview = self._dated_table(
            "overview", OVERVIEW_SCHEMA, "window_start", ["window_start"]
        )

    def process(self, batch: DataFrame) -> None:
        with recorded(self.ledger, batch) as affected:
            steps = affected.per(SLIDE_DURATION)
            recompute_groups(
                self.overview,
                steps,
                lambda scope: window_overview(scope.inside(self.ledger)),
            )

    def result(self) -> DataFrame:
        return self.overview.read().select(*OVERVIEW_SCHEMA.names)


class QualityMonitor(Monitor):
    """Maintains coherence and freshness statuses for ten-minute windows with a five-minute slide."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = self._ledger("bikes_available", "capacity")
        self.counts = self._dated_table(
            "step_counts", STEP_COUNTS_SCHEMA, "step_start", ["step_start"]
        )
        self.verdicts = self._dated_table(
            "verdicts", QUALITY_STATUS_SCHEMA, "window_start", ["window_start"]
        )

    def process(self, batch: DataFrame) -> None:
        with recorded(self.ledger, batch) as affected:
            steps = affected.per(SLIDE_DURATION)
            recompute_groups(
                self.counts, steps, lambda scope: step_counts(scope.inside(self.ledger))
            )
        if affected.dates:
            self._judge(affected)

    def result(self) -> DataFrame:
        return self.verdicts.read().select(*QUALITY_STATUS_SCHEMA.names)

    def _judge(self, affected: Touched) -> None:
        """Recompute date partitions that have affected windows or gain some as the time range grows."""
        count_dates = self.counts.dates()
        step_no = interval_no("step_start", SLIDE_DURATION)
        boundary_counts = self.counts.read([count_dates[0], count_dates[-1]])
        first_window, last_window = boundary_counts.agg(
            F.min(step_no) - 1, F.max(step_no)
        ).first()
        first_window = max(first_window, (date.min - EPOCH) // SLIDE_DURATION)

        def get_window_dates(start_window: int, end_window: int) -> set[date]:
            epoch_days = range(
                max(start_window, first_window) // _STEPS_PER_DAY,
                end_window // _STEPS_PER_DAY + 1,
            )
            return {EPOCH + day * DAY for day in epoch_days}

        status_dates = self.verdicts.dates()
        stale_dates = get_window_dates(first_window, last_window) - set(status_dates)
        if status_dates and min(stale_dates, default=date.max) < status_dates[0]:
            stale_dates.add(status_dates[0])
        if status_dates and max(stale_dates, default=date.min) > status_dates[-1]:
            stale_dates.add(status_dates[-1])
        for min_micros, max_micros in affected.extent.spans.values():
            stale_dates |= get_window_dates(
                min_micros // micros(SLIDE_DURATION) - 1,
                max_micros // micros(SLIDE_DURATION),
            )

        def compute_statuses(scope: Touched) -> DataFrame:
            day_starts = [((day - EPOCH) // SLIDE_DURATION,) for day in scope.dates]
            window_no = F.explode(
                F.sequence("start", F.col("start") + _STEPS_PER_DAY - 1)
            )
            windows = create_literal_df(
                self.folder.spark, day_starts, "start long"
            ).select(window_no.alias("window_no"))
            next_dates = [day + DAY for day in scope.dates if day < date.max]
            counts = self.counts.read([*scope.dates, *next_dates])
            return compute_sliding_quality_status(
                counts,
                windows.filter(F.col("window_no").between(first_window, last_window)),
            )

        recompute_groups(
            self.verdicts, Touched().including(stale_dates), compute_statuses
        )
