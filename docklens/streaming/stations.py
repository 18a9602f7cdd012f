"""Per-station monitors for status changes, inactivity and bike availability."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    hour_of_day,
    timestamp_lit,
    interval_no,
    micros,
    micros_between,
    seconds_between,
    shift,
    utc_date,
)
from docklens.functions.rounding import exceeds_threshold
from docklens.ingest.load import deduplicate_readings
from docklens.ingest.validation import (
    validate_readings,
    is_accepted,
    filter_valid_readings,
)
from docklens.operators.extent import measure_extent, date_range_predicate
from docklens.operators.frames import union_by_name
from docklens.operators.keyed import broadcast_if_small, first_per_key
from docklens.operators.scans import (
    SLICE_ROWS,
    with_preceding_aggregates,
    with_sampled_slices,
)
from docklens.operators.series import MAX_GAP
from docklens.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    SNAPSHOT_KEY,
    STRING,
    schema,
)
from docklens.session import cached
from docklens.sources.files import OwnFolder
from docklens.sources.scratch import materialize_with_metrics, workspace
from docklens.sources.tables import OverwriteTable
from docklens.sources.touched import (
    Touched,
    get_interrupted_dates,
    recompute_groups,
    rewriting,
)
from docklens.streaming.monitor import Monitor, recorded

_MIN_ARRIVAL_NO = -(2**63)

LIVE_STATUS_SCHEMA = schema(station_code=STRING, collected_at=TIMESTAMP, status=STRING)
STATUS_CHANGES_SCHEMA = schema(
    arrival_no=LONG,
    station_code=STRING,
    collected_at=TIMESTAMP,
    previous_collected_at=TIMESTAMP,
    old_status=STRING,
    new_status=STRING,
)
EMPTY_PERIODS_SCHEMA = schema(
    station_code=STRING,
    started_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    empty_readings=LONG,
)
EMPTY_ALERTS_SCHEMA = StructType([*EMPTY_PERIODS_SCHEMA, *schema(is_absorbed=BOOLEAN)])
LAST_SEEN_SCHEMA = schema(
    station_code=STRING, last_heard_at=TIMESTAMP, newest_collected_at=TIMESTAMP
)
SILENT_STATIONS_SCHEMA = schema(
    station_code=STRING,
    last_heard_at=TIMESTAMP,
    silent_seconds=DOUBLE,
    newest_collected_at=TIMESTAMP,
)
BASELINE_SCHEMA = schema(
    station_code=STRING, hour_of_day=INT, usual_bikes=DOUBLE, spread=DOUBLE
)
ANOMALOUS_READINGS_SCHEMA = schema(
    arrival_no=LONG,
    station_code=STRING,
    collected_at=TIMESTAMP,
    bikes_available=INT,
    usual_bikes=DOUBLE,
    score=DOUBLE,
)


def status_changes(statuses: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Detect status changes among readings that advance their station's event time.

    The previous state of a reading is a running maximum over earlier arrivals: the latest by event
    time, with ties broken by earliest arrival. It is computed in slices of about ``slice_rows``
    arrivals to handle skew, so a high-volume station is not processed by a single task.
    """
    arrival_no = F.col("arrival_no")
    sliced = with_sampled_slices(
        statuses,
        "slice_no",
        arrival_no,
        among=statuses,
        size=statuses.count(),
        slice_rows=slice_rows,
    )
    state = F.struct(
        "collected_at", F.bitwise_not(arrival_no).alias("earliness"), "status"
    )
    with_previous_state = with_preceding_aggregates(
        sliced, ["station_code"], arrival_no, F.col("slice_no"), found=(F.max, state)
    )
    previous_state = F.col("found")
    return with_previous_state.filter(
        (F.col("collected_at") > previous_state["collected_at"])
        & (F.col("status") != previous_state["status"])
    ).select(
        "arrival_no",
        *SNAPSHOT_KEY,
        previous_state["collected_at"].alias("previous_collected_at"),
        previous_state["status"].alias("old_status"),
        F.col("status").alias("new_status"),
    )


class StatusChangeMonitor(Monitor):
    """Appends an event whenever a station goes in or out of service, or opens or closes."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.live = OverwriteTable(self.folder / "live_status", LIVE_STATUS_SCHEMA)
        self.changes = self._dated_table(
            "changes", STATUS_CHANGES_SCHEMA, "collected_at", SNAPSHOT_KEY
        )

    def process(self, batch: DataFrame) -> None:
        incoming = filter_valid_readings(batch).select(
            *SNAPSHOT_KEY, station.station_status().alias("status"), "arrival_no"
        )
        stored = self.live.read().withColumn("arrival_no", F.lit(_MIN_ARRIVAL_NO))
        latest_first = F.struct(-F.unix_micros("collected_at"), "arrival_no")
        with cached(union_by_name(stored, incoming.distinct())) as statuses:
            # Write events first: once the status is updated, a retry would detect no changes.
            self.changes.append_new(status_changes(statuses))
            self.live.replace(first_per_key(statuses, ["station_code"], latest_first))

    def result(self) -> DataFrame:
        return self.changes.read().select(*STATUS_CHANGES_SCHEMA.names)


def _is_empty_while_open() -> Column:
    return station.is_open_for_rental() & station.is_empty()


def empty_pieces(readings: DataFrame) -> DataFrame:
    """Aggregate readings of open, empty stations into one segment per station and tumbling window.

    The window length equals the maximum allowed gap, so a segment always belongs to a single empty
    period. This limits each station to a few dozen rows per day, however often it reports.
    """
    return (
        readings.filter(_is_empty_while_open())
        .groupBy("station_code", interval_no("collected_at", MAX_GAP))
        .agg(
            F.min("collected_at").alias("started_at"),
            F.max("collected_at").alias("last_seen_at"),
            F.count("*").alias("empty_readings"),
        )
        .select(*EMPTY_PERIODS_SCHEMA.names)
    )


def merge_empty_periods(segments: DataFrame, wanted: Column) -> DataFrame:
    """Sessionize each station's segments, keeping periods with a segment that matches ``wanted``."""
    station_window = Window.partitionBy("station_code").orderBy("started_at")
    gap_micros = micros_between(
        F.lag("last_seen_at").over(station_window), "started_at"
    )
    return (
        segments.withColumns(
            {"after_pause": gap_micros > micros(MAX_GAP), "is_wanted": wanted}
        )
        .withColumn("spell_no", F.count_if("after_pause").over(station_window))
        .groupBy("station_code", "spell_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("empty_readings").alias("empty_readings"),
            F.max("is_wanted").alias("is_wanted"),
        )
        .filter("is_wanted")
        .select(*EMPTY_PERIODS_SCHEMA.names)
    )


class EmptyStationMonitor(Monitor):
    """Maintains a table of periods in which an open station kept reporting no bikes.

    Alerts are partitioned by start date. If a late reading merges an alert into an earlier one, it
    is soft-deleted: it stays in its partition, flagged ``is_absorbed`` and excluded from the result.
    """

    def __init__(
        self, spark: SparkSession, location: str, min_length: timedelta = HOUR
    ):
        super().__init__(spark, location)
        self.min_length = min_length
        self.ledger = self._ledger("is_installed", "is_renting", "bikes_available")
        key_cols = ["station_code", "started_at"]
        self.pieces = self._dated_table(
            "pieces", EMPTY_PERIODS_SCHEMA, "started_at", key_cols
        )
        self.alerts = self._dated_table(
            "alerts", EMPTY_ALERTS_SCHEMA, "started_at", key_cols
        )

    def process(self, batch: DataFrame) -> None:
        with recorded(self.ledger, batch) as readings:
            empty_readings = readings.rows.filter(_is_empty_while_open())
            affected = Touched(
                empty_readings, measure_extent(empty_readings, "collected_at")
            )
            intervals = affected.per(MAX_GAP, "station_code")
            recompute_groups(
                self.pieces,
                intervals,
                lambda scope: empty_pieces(scope.inside(self.ledger)),
            )
            affected = affected.including(get_interrupted_dates(self.alerts))
            if affected.dates:
                with workspace(batch.sparkSession, "spells") as scratch_dir:
                    self._file_alerts(
                        *self._whole_spells(affected, scratch_dir), scratch_dir
                    )

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter(~F.col("is_absorbed"))
            .select(*EMPTY_PERIODS_SCHEMA.names)
        )

    def _whole_spells(
        self, affected: Touched, scratch_dir: OwnFolder
    ) -> tuple[DataFrame, set[date]]:
        """Return complete empty periods for the affected stations and dates, plus the dates read.

        The partition scan widens only while a period may extend into an unread date.
        """
        stored_dates, scan_radius = set(self.pieces.dates()), DAY
        padded_bounds = {
            "before": shift("started_at", -MAX_GAP),
            "after": shift("last_seen_at", MAX_GAP),
        }
        while True:
            scan_dates = {
                day
                for day in stored_dates
                if any(abs(day - d) <= scan_radius for d in affected.dates)
            }
            segments = self.pieces.read(scan_dates)
            unread_dates = stored_dates - scan_dates
            if not affected.whole:
                station_codes = affected.rows.select("station_code").distinct()
                segments = segments.join(
                    broadcast_if_small(station_codes, affected.extent.rows),
                    "station_code",
                )
            periods, metrics = materialize_with_metrics(
                merge_empty_periods(
                    segments, date_range_predicate("started_at", affected.dates)
                ).withColumns(padded_bounds),
                scratch_dir,
                cut=F.count_if(
                    date_range_predicate("before", unread_dates)
                    | date_range_predicate("after", unread_dates)
                ),
            )
            if not metrics["cut"]:
                return periods.drop(*padded_bounds), scan_dates
            scan_radius *= 4

    def _file_alerts(
        self, periods: DataFrame, dates: set[date], scratch_dir: OwnFolder
    ) -> None:
        """Upsert alerts. Periods only grow, so a longer alert supersedes any that it contains."""
        meets_min_length = micros_between("started_at", "last_seen_at") >= micros(
            self.min_length
        )
        was_absorbed = F.col("is_absorbed").alias("was_absorbed")
        station_window = Window.partitionBy("station_code").orderBy("started_at")
        max_previous_end = F.max("last_seen_at").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_absorbed = F.col("was_absorbed") | (F.col("started_at") <= max_previous_end)
        has_changed = ~F.col("is_absorbed").eqNullSafe(F.col("was_absorbed"))
        merged, metrics = materialize_with_metrics(
            union_by_name(self.alerts.read(dates), periods.filter(meets_min_length))
            .groupBy("station_code", "started_at")
            .agg(
                F.max(F.struct("last_seen_at", "empty_readings", was_absorbed)).alias(
                    "longest"
                )
            )
            .select("station_code", "started_at", "longest.*")
            .withColumn("is_absorbed", is_absorbed.eqNullSafe(True)),
            scratch_dir,
            changed=F.collect_set(F.when(has_changed, utc_date("started_at"))),
        )
        with rewriting(self.alerts, metrics["changed"]):
            if metrics["changed"]:
                self.alerts.replace_dates(
                    merged.filter(
                        date_range_predicate("started_at", metrics["changed"])
                    )
                )


class SilenceMonitor(Monitor):
    """Tracks stations inactive for longer than ``patience``, as of the latest ``received_at``.

    State is one row per station and is unaffected by arrival order or duplicates.
    """

    def __init__(
        self, spark: SparkSession, location: str, patience: timedelta = 10 * MINUTE
    ):
        super().__init__(spark, location)
        self.patience = patience
        self.heard = OverwriteTable(self.folder / "last_heard", LAST_SEEN_SCHEMA)
        self.silent = OverwriteTable(
            self.folder / "silent_stations", SILENT_STATIONS_SCHEMA
        )

    def process(self, batch: DataFrame) -> None:
        # Rejected readings get a null key: they advance stream time but are not station activity.
        accepted_code = F.when(is_accepted(), F.col("station_code"))
        incoming = validate_readings(batch).select(
            accepted_code, "received_at", "collected_at"
        )
        key_col, *time_cols = LAST_SEEN_SCHEMA.names
        combined = self.heard.read().union(incoming)
        self.heard.replace(
            combined.groupBy(key_col).agg(
                *[F.max(name).alias(name) for name in time_cols]
            )
        )

        last_seen = self.heard.read()
        stream_time = from_micros(
            last_seen.agg(F.unix_micros(F.max("last_heard_at"))).first()[0]
        )
        is_timed_out = micros_between("last_heard_at", stream_time) > micros(
            self.patience
        )
        inactive_stations = last_seen.filter(
            F.col("station_code").isNotNull() & is_timed_out
        )
        self.silent.replace(
            inactive_stations.withColumn(
                "silent_seconds", seconds_between("last_heard_at", stream_time)
            )
        )

    def result(self) -> DataFrame:
        return self.silent.read()


def usual_levels(
    snapshots: DataFrame, before: datetime, min_snapshots: int = 10
) -> DataFrame:
    """Compute the mean and stddev (at least 1) of available bikes per station and UTC hour of day."""
    return (
        snapshots.filter(F.col("collected_at") < timestamp_lit(before))
        .groupBy("station_code", hour_of_day().alias("hour_of_day"))
        .agg(
            F.avg("bikes_available").alias("usual_bikes"),
            F.greatest(F.stddev_pop("bikes_available"), F.lit(1.0)).alias("spread"),
            F.count("*").alias("snapshots"),
        )
        .filter(F.col("snapshots") >= min_snapshots)
    )


class UnusualReadingMonitor(Monitor):
    """Appends readings that are z-score outliers against the station-hour baseline from ``learn``."""

    def __init__(self, spark: SparkSession, location: str, max_score: float = 2.5):
        super().__init__(spark, location)
        self.max_score = max_score
        self.ledger = self._ledger()
        self.levels = OverwriteTable(self.folder / "usual_levels", BASELINE_SCHEMA)
        self.alerts = self._dated_table(
            "alerts", ANOMALOUS_READINGS_SCHEMA, "collected_at", SNAPSHOT_KEY
        )

    def learn(self, snapshots: DataFrame, before: datetime) -> None:
        self.levels.replace(usual_levels(snapshots, before))

    def has_learned(self) -> bool:
        return self.levels.versions.current() is not None

    def process(self, batch: DataFrame) -> None:
        readings = filter_valid_readings(batch).select(
            "arrival_no", *SNAPSHOT_KEY, "bikes_available"
        )
        with cached(readings):
            extent = measure_extent(readings, "collected_at")
            if not extent.rows:
                return
            with cached(
                self.ledger.unseen(deduplicate_readings(readings), extent)
            ) as new_readings:
                # Write alerts first: a retry does not score readings already in the ledger.
                self.alerts.append_new(self._unusual(new_readings), extent)
                self.ledger.append(new_readings)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*ANOMALOUS_READINGS_SCHEMA.names)

    def _unusual(self, readings: DataFrame) -> DataFrame:
        z_score = (F.col("bikes_available") - F.col("usual_bikes")) / F.col("spread")
        return (
            readings.withColumn("hour_of_day", hour_of_day())
            .join(self.levels.read(), ["station_code", "hour_of_day"])
            .withColumn("score", z_score)
            .filter(exceeds_threshold("score", self.max_score, tolerance=1e-9))
        )
