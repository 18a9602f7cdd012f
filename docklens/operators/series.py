"""Skew-resistant window operations on snapshot time series.

Partitioning a window by station alone would send all rows of a high-volume station to one task.
To avoid this, ``with_slices`` first splits each station's series into time slices of bounded size.
The other operators process those slices independently and exchange only boundary data. Results do
not depend on the slice boundaries.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import as_column
from docklens.functions.clock import DAY, MINUTE, interval_no, micros, micros_between
from docklens.operators.frames import union_by_name
from docklens.operators.keyed import broadcast_if_small, newest
from docklens.operators.scans import (
    SLICE_ROWS,
    Measure,
    with_preceding_aggregates,
    with_sampled_slices,
)
from docklens.operators.sizing import spread
from docklens.sources.scratch import materialize

# A station's state is treated as unknown between snapshots further apart than this.
MAX_GAP = 30 * MINUTE

_SLICE_KEY = ["station_code", "slice_no"]


def with_slices(snapshots_df: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``slice_no``, which is non-decreasing over time for each station.

    Slices default to one day. A single pass over the keys detects skewed stations, which exceed
    ``slice_rows`` on any day. These are sliced by row count instead, which also splits up bursts.
    """
    day_no = interval_no("collected_at", DAY)
    daily_count = F.col("count")
    skewed_df = (
        snapshots_df.groupBy("station_code", day_no)
        .count()
        .groupBy("station_code")
        .agg(F.max(daily_count).alias("busiest_day"), F.sum(daily_count).alias("rows"))
        .filter(F.col("busiest_day") > slice_rows)
    )
    station_count, row_count = skewed_df.agg(F.count("*"), F.sum("rows")).first()
    if not station_count:
        return snapshots_df.withColumn("slice_no", day_no)
    hot_keys_df = materialize(
        skewed_df.select("station_code", F.lit(True).alias("_is_dense"))
    )
    flagged_df = snapshots_df.join(
        broadcast_if_small(hot_keys_df, station_count), "station_code", "left"
    )
    time_micros = F.unix_micros("collected_at")
    is_skewed = F.col("_is_dense")
    sliced = with_sampled_slices(
        flagged_df,
        "slice_no",
        time_micros,
        flagged_df.filter(is_skewed),
        row_count,
        slice_rows,
    )
    slice_no = F.when(is_skewed, F.col("slice_no")).otherwise(day_no)
    return sliced.select(*snapshots_df.columns, slice_no.alias("slice_no"))


def with_previous(
    sliced: DataFrame, fields: Sequence[str], max_gap: timedelta | None = MAX_GAP
) -> DataFrame:
    """Add the timestamp and ``fields`` of the station's previous snapshot as ``previous_<name>``.

    These are null if there is no previous snapshot within ``max_gap``. Each slice is seeded with a
    copy of the last snapshot before it. Triggers a count to bound the rows sorted per task.
    """
    lag_cols = ["collected_at", *fields]
    next_slice = F.lead("slice_no").over(
        Window.partitionBy("station_code").orderBy("slice_no")
    )
    seeds_df = (
        sliced.groupBy(*_SLICE_KEY)
        .agg(*map(newest, lag_cols))
        .withColumns({"slice_no": next_slice, "_is_copy": F.lit(True)})
    )
    window = Window.partitionBy(*_SLICE_KEY).orderBy("collected_at")
    gap = micros_between(F.lag("collected_at").over(window), "collected_at")
    within_max_gap = F.lit(True) if max_gap is None else gap <= micros(max_gap)
    lag_exprs = {
        f"previous_{name}": F.when(within_max_gap, F.lag(name).over(window))
        for name in lag_cols
    }
    partitioned_df = spread(
        union_by_name(sliced, seeds_df), sliced.count(), *_SLICE_KEY
    )
    return (
        partitioned_df.withColumns(lag_exprs)
        .filter(F.isnull("_is_copy"))
        .drop("_is_copy")
    )


def steps(
    sliced: DataFrame, fields: Sequence[str], max_gap: timedelta | None = MAX_GAP
) -> DataFrame:
    """Apply ``with_previous`` and drop the rows that have no previous snapshot."""
    return with_previous(sliced, fields, max_gap).filter(
        F.isnotnull("previous_collected_at")
    )


def with_following_aggregates(sliced: DataFrame, **measures: Measure) -> DataFrame:
    """Add each measure aggregated over all of the station's later snapshots, with no time limit."""
    reverse_order = -F.unix_micros("collected_at")
    return with_preceding_aggregates(
        sliced, ["station_code"], reverse_order, -F.col("slice_no"), **measures
    )


def runs(
    sliced: DataFrame,
    values: Sequence[str],
    *,
    group: Sequence[str] = ("station_code",),
    max_gap: timedelta | None = None,
    wanted: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Collapse consecutive snapshots with equal ``values`` into one row per run (gaps and islands).

    Comparison is null-safe, and a gap above ``max_gap`` ends a run. The output has the group,
    value and measure columns, plus ``first_at``, ``last_at``, the ``snapshots`` count, ``next_at``
    (the timestamp of the next snapshot, if any) and the run's starting ``slice_no``.
    ``wanted`` is a filter on these columns, applied as soon as a run is complete.
    """
    segments_df = _snapshots_to_segments(sliced, [*group, *values], measures)
    return _merge_segments(segments_df, values, group, max_gap, wanted, measures)


def steady_runs(sliced: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the same rows as ``runs``, optimized for ``values`` that rarely change per station.

    Slices with constant values are pre-aggregated to one row before the shuffle, so only the
    snapshots in the remaining slices need sorting.
    """
    segments_df = _snapshots_to_segments(sliced, ["station_code", *values], {})
    merged_df = materialize(
        segments_df.groupBy(*_SLICE_KEY, *values).agg(*_span_aggregates())
    )
    changed_df = materialize(
        merged_df.groupBy(*_SLICE_KEY).count().filter(F.col("count") > 1)
    )
    reduced_df = union_by_name(
        merged_df.join(changed_df, _SLICE_KEY, "left_anti"),
        segments_df.join(changed_df, _SLICE_KEY, "left_semi"),
    )
    return _merge_segments(reduced_df, values, ["station_code"], None, None, {})


def _snapshots_to_segments(
    sliced: DataFrame, columns: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Convert each snapshot to a segment: a time range with constant values within one slice."""
    return sliced.select(
        *columns,
        "slice_no",
        F.col("collected_at").alias("first_at"),
        F.col("collected_at").alias("last_at"),
        F.lit(1).alias("snapshots"),
        *[as_column(value).alias(name) for name, (_, value) in measures.items()],
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("snapshots").alias("snapshots"),
    ]


def _merge_segments(
    segments_df: DataFrame,
    values: Sequence[str],
    group: Sequence[str],
    max_gap: timedelta | None,
    wanted: Column | None,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Merge segments into runs, first within each slice and then across slice boundaries.

    Only a slice's first and last runs can cross a boundary, so only those enter the group-wide
    merge. That task receives at most two rows per slice, however often the station reports.
    """
    window = Window.partitionBy(*group, "_part").orderBy("first_at")
    previous_end = F.lag("last_at").over(window)
    is_adjacent = F.coalesce(F.lag("next_at").over(window), "first_at") == F.col(
        "first_at"
    )
    continues_run = previous_end.isNotNull() & is_adjacent
    for name in values:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    if max_gap is not None:
        continues_run &= micros_between(previous_end, "first_at") <= micros(max_gap)
    boundary_exprs = {
        "_starts": ~continues_run,
        "_leads": previous_end.isNull(),
        "_next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
    }
    run_no = F.count_if("_starts").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    agg_exprs = [
        *_span_aggregates(),
        F.max_by("_next_at", "first_at").alias("next_at"),
        F.min("slice_no").alias("slice_no"),
        F.max("_leads").alias("_leads"),
        *[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()],
    ]

    def merge_adjacent(df: DataFrame) -> DataFrame:
        numbered_df = df.withColumns(boundary_exprs).withColumn("_run", run_no)
        return numbered_df.groupBy(*group, "_part", "_run", *values).agg(*agg_exprs)

    wanted = F.lit(True) if wanted is None else wanted
    is_complete = ~F.col("_leads") & F.col("next_at").isNotNull()
    slice_no = F.col("slice_no")
    null_timestamp = F.lit(None).cast("timestamp")
    slice_runs_df = merge_adjacent(
        segments_df.withColumns({"_part": slice_no, "next_at": null_timestamp})
    )
    candidates_df = slice_runs_df.filter(wanted | ~is_complete)
    merged_df = merge_adjacent(
        candidates_df.withColumn("_part", F.when(is_complete, slice_no))
    )
    return merged_df.filter(wanted).drop("_part", "_run", "_leads")
