"""Forward as-of join that matches rows to the next refresh cycle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import DAY, MINUTE, from_micros, interval_no, micros
from docklens.operators.frames import explode_range
from docklens.operators.keyed import broadcast_if_small
from docklens.operators.scans import with_preceding_aggregates
from docklens.sources.scratch import materialize_with_metrics

_BUCKET_DURATION = 5 * MINUTE


class RunLog:
    """Distinct refresh cycle timestamps, numbered from 1 as ``run_no``.

    The log has one row per cycle, so it grows with elapsed time rather than data volume.
    """

    def __init__(self, cycle_runs: DataFrame):
        numbered_df = with_preceding_aggregates(
            cycle_runs.select("run_at").distinct(),
            [],
            F.col("run_at"),
            interval_no("run_at", DAY),
            run_no=(F.sum, F.lit(1)),
            previous_run_at=(F.max, "run_at"),
        ).withColumn("run_no", (F.coalesce("run_no", F.lit(0)) + 1).cast("int"))
        self.runs, metrics = materialize_with_metrics(
            numbered_df,
            size=F.count("*"),
            first=F.min(F.unix_micros("run_at")),
            last=F.max(F.unix_micros("run_at")),
        )
        self.size = metrics["size"]
        self._first_micros = metrics["first"] or 0
        self._last_micros = metrics["last"] or 0

    @property
    def first_run_at(self) -> Column:
        return from_micros(self._first_micros)

    @property
    def last_run_at(self) -> Column:
        return from_micros(self._last_micros)

    def with_next_run(
        self, df: DataFrame, time_col: Column, output_col: str
    ) -> DataFrame:
        """Add the number of the first run at or after ``time_col``, or ``size + 1`` if none exists.

        The interval before each run is exploded into the time buckets it overlaps, which turns the
        range join into an equi-join with about one candidate per row.
        """
        intervals_df = explode_range(
            self.runs,
            "_cell",
            interval_no(F.coalesce("previous_run_at", "run_at"), _BUCKET_DURATION),
            interval_no("run_at", _BUCKET_DURATION),
        ).select(
            "_cell",
            F.col("previous_run_at").alias("_after"),
            F.col("run_at").alias("_until"),
            F.col("run_no").alias(output_col),
        )
        max_rows = (
            (self._last_micros - self._first_micros) // micros(_BUCKET_DURATION)
            + 1
            + self.size
        )
        lookup_time = F.greatest(time_col, self.first_run_at)
        join_condition = (
            (interval_no(lookup_time, _BUCKET_DURATION) == F.col("_cell"))
            & (F.col("_after").isNull() | (lookup_time > F.col("_after")))
            & (lookup_time <= F.col("_until"))
        )
        return (
            df.join(broadcast_if_small(intervals_df, max_rows), join_condition, "left")
            .withColumn(output_col, F.coalesce(output_col, F.lit(self.size + 1)))
            .drop("_cell", "_after", "_until")
        )

    @staticmethod
    def accumulate(
        deltas_df: DataFrame, group: Sequence[str], columns: Iterable[str]
    ) -> DataFrame:
        """Convert deltas to running totals. Expects at most one row per group and ``run_no``."""
        window = Window.partitionBy(*group).orderBy("run_no")
        return deltas_df.withColumns(
            {name: F.sum(name).over(window) for name in columns}
        )

    def hold_until_next_change(
        self, changes_df: DataFrame, group: Sequence[str]
    ) -> DataFrame:
        """Forward-fill each row across ``run_no`` values until the group's next change."""
        window = Window.partitionBy(*group).orderBy("changed_at")
        intervals_df = changes_df.withColumnRenamed("run_no", "changed_at").withColumn(
            "next_change", F.lead("changed_at", 1, self.size + 1).over(window)
        )
        filled_df = explode_range(
            intervals_df, "run_no", F.col("changed_at"), F.col("next_change") - 1
        )
        return filled_df.drop("changed_at", "next_change")

    def with_run_time(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``run_no`` with the run's timestamp."""
        run_times_df = self.runs.select("run_no", F.col("run_at").alias(output_col))
        return df.join(broadcast_if_small(run_times_df, self.size), "run_no").drop(
            "run_no"
        )
