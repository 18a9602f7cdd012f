"""Cumulative aggregates (sum, min, max) and ranks over groups too large for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import ColumnOrName, as_column
from docklens.operators.frames import union_by_name
from docklens.sources.scratch import materialize_with_metrics

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[str], Column], ColumnOrName]

# Approximate limit on the rows of one group that a single task should sort.
SLICE_ROWS = 50_000

# Once this limit is reached, slices grow in size rather than in number.
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 1_000_000


def with_sampled_slices(
    rows: DataFrame,
    output_col: str,
    order: Column,
    among: DataFrame,
    size: int,
    slice_rows: int,
) -> DataFrame:
    """Add an ascending slice number that range-partitions ``among`` evenly by a numeric ``order``.

    ``size`` is the row count of ``among``. Boundaries are sampled from its values, so they follow
    the data distribution. Slice sizes vary slightly, so the target is half of ``slice_rows``.
    """
    sort_key = order.cast("double")
    boundaries = _sample_slice_boundaries(among.select(sort_key), size, slice_rows)
    if not boundaries:
        return rows.withColumn(output_col, F.lit(0).cast("long"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_cut_by",
        outputCol=output_col,
    )
    bucketed_df = bucketizer.transform(rows.withColumn("_cut_by", sort_key))
    return bucketed_df.withColumn(output_col, F.floor(output_col)).drop("_cut_by")


def sampled_text_slice(
    text_col: str, among: DataFrame, size: int, slice_rows: int
) -> Column:
    """Compute a string column's slice number by binary search. See ``with_sampled_slices``."""
    boundaries = _sample_slice_boundaries(among.select(text_col), size, slice_rows)
    if not boundaries:
        return F.lit(0)

    def advance(index: Column, stride: Column) -> Column:
        should_advance = F.get(F.lit(boundaries), index + stride - 1) <= F.col(text_col)
        return F.when(should_advance, index + stride).otherwise(index)

    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _sample_slice_boundaries(values_df: DataFrame, size: int, slice_rows: int) -> list:
    if size <= slice_rows:
        return []
    num_slices = min(2 * size / max(slice_rows, 1), _MAX_SLICES)
    sample_df = values_df.sample(
        min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES, size) / size, seed=0
    )
    samples = sorted(value for (value,) in sample_df.collect())
    return sorted(set(samples[:: max(1, int(len(samples) / num_slices))]))


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Column,
    slice_no: Column,
    **measures: Measure,
) -> DataFrame:
    """Add each measure aggregated over the group's preceding rows, or null if there are none.

    ``order`` must be non-null and unique within a group. ``slice_no`` is a coarser key that must
    be non-decreasing in ``order``. Each slice is scanned independently, seeded with one row that
    aggregates all earlier slices, so the group-wide window only processes one row per slice.
    """
    input_exprs = {name: as_column(value) for name, (_, value) in measures.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    sliced_df = rows.withColumns({"_slice": slice_no, "_order": order, **input_exprs})

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_first(order_col)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}

    seeds_df = (
        sliced_df.groupBy(*group, "_slice")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(aggregate_preceding(group, "_slice"))
    )
    return (
        union_by_name(sliced_df, seeds_df)
        .withColumns(aggregate_preceding([*group, "_slice"], "_order"))
        .filter(F.col("_order").isNotNull())
        .drop("_slice", "_order")
    )


def compute_cumulative_counts(
    rows: DataFrame, group: Sequence[str], value_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Count the rows ``equal`` to and ``below`` each distinct value of ``value_col`` per group.

    Ties are aggregated before the shuffle. Values are sorted in slices with sampled boundaries,
    so a skewed distribution does not unbalance the slices.
    """
    counts_df, metrics = materialize_with_metrics(
        rows.groupBy(*group, value_col).agg(F.count("*").alias("equal")),
        size=F.count("*"),
    )
    order = F.col(value_col)
    sliced_df = with_sampled_slices(
        counts_df, "_part", order, counts_df, metrics["size"], slice_rows
    )
    cumulative_df = with_preceding_aggregates(
        sliced_df, group, order, F.col("_part"), below=(F.sum, "equal")
    )
    return cumulative_df.withColumn("below", F.coalesce("below", F.lit(0))).drop(
        "_part"
    )


def with_ranks(
    rows: DataFrame,
    group: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    **sort_keys: Column,
) -> DataFrame:
    """Add a rank within the group for each sort key. Sort keys must be numeric and non-null.

    Ranks are ascending; ties share a rank and leave a gap. The input is counted first, and each
    group is sorted in a single task only if the total row count is at most ``slice_rows``.
    """
    rows, metrics = materialize_with_metrics(rows, size=F.count("*"))
    ranked_df = rows
    for name, sort_key in sort_keys.items():
        if metrics["size"] <= slice_rows:
            window = Window.partitionBy(*group).orderBy(sort_key)
            ranked_df = ranked_df.withColumn(name, F.rank().over(window).cast("long"))
        else:
            keyed_df = rows.withColumn("_value", sort_key)
            cumulative_df = compute_cumulative_counts(
                keyed_df, group, "_value", slice_rows
            )
            lookup_df = cumulative_df.select(
                *group, "_value", (F.col("below") + 1).alias(name)
            )
            ranked_df = ranked_df.withColumn("_value", sort_key).join(
                lookup_df, [*group, "_value"]
            )
    return ranked_df.select(*rows.columns, *sort_keys)
