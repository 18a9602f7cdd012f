"""Correlation of bike availability between neighbouring stations.

Joining two time series by hour would shuffle every hourly row once per neighbour. Instead, each
series is packed into two-week blocks, and each pair of blocks is reduced to mergeable moments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.patterns import hourly_means
from docklens.functions import clamp
from docklens.functions.clock import HOUR, interval_no
from docklens.operators.proximity import pairs_within
from docklens.schemas import DOUBLE, LONG, STRING, schema
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize
from docklens.spatial.places import WALKING_M, placed_stations

register_module_by_value(__name__)

_BLOCK_HOURS = 14 * 24

_PAIR_COLUMNS = ["station_a", "station_b", "distance_m"]
_PRODUCT_TERMS = ["aa", "ab", "bb"]
_MOMENTS_SCHEMA = schema(
    station_a=STRING,
    station_b=STRING,
    distance_m=DOUBLE,
    hours=LONG,
    **{
        f"{moment}_{side}": DOUBLE for side in "ab" for moment in ["mean", "min", "max"]
    },
    **dict.fromkeys(_PRODUCT_TERMS, DOUBLE),
)


def compute_neighbour_correlation(
    snapshots: DataFrame, radius_m: float = WALKING_M, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean bike counts for each pair of nearby stations.

    Only hours present in both series are used. The correlation is null if either series is
    constant over those hours.
    """
    stations = placed_stations(snapshots)
    blocks = materialize(_build_hourly_blocks(snapshots))
    join_sides = stations.toDF("station_a", "site"), stations.toDF("station_b", "other")
    moments = (
        pairs_within(*join_sides, ("site", "other"), radius_m)
        .filter(F.col("station_a") < F.col("station_b"))
        .join(blocks.toDF("station_a", "block_no", "a"), "station_a")
        .join(blocks.toDF("station_b", "block_no", "b"), ["station_b", "block_no"])
        .select(*_PAIR_COLUMNS, "a", "b")
        .mapInArrow(_compute_block_moments, _MOMENTS_SCHEMA)
    )

    hours = F.col("hours")
    pair_window = Window.partitionBy("station_a", "station_b")

    def centre_block_mean(side: str) -> Column:
        """Return the block mean minus the overall mean across the pair's shared hours."""
        mean = F.col(f"mean_{side}")
        return mean - F.sum(mean * hours).over(pair_window) / F.sum(hours).over(
            pair_window
        )

    aa, ab, bb = (
        F.sum(F.col(x + y) + hours * F.col(x) * F.col(y)) for x, y in _PRODUCT_TERMS
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    pearson = clamp(F.try_divide(ab, F.sqrt(aa * bb)), -1.0, 1.0)
    return (
        moments.filter(hours > 0)
        .withColumns({side: centre_block_mean(side) for side in "ab"})
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum(hours).alias("shared_hours"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def _build_hourly_blocks(snapshots: DataFrame) -> DataFrame:
    """Collect the hourly means and their hour offsets into arrays, per station and block."""
    hour_offset = F.pmod(interval_no("hour_bucket", HOUR), F.lit(_BLOCK_HOURS)).cast(
        "short"
    )
    entries = F.collect_list(F.struct(hour_offset.alias("place"), "mean_bikes"))
    series = F.struct(
        entries["place"].alias("places"), entries["mean_bikes"].alias("means")
    )
    block_no = interval_no("hour_bucket", _BLOCK_HOURS * HOUR).alias("block_no")
    return (
        hourly_means(snapshots)
        .groupBy("station_code", block_no)
        .agg(series.alias("series"))
    )


def _compute_block_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute mean, min, max and sums of centred products over each block pair's shared hours."""
    for batch in batches:
        series = {side: _to_dense_matrix(batch[side]) for side in "ab"}
        shared_mask = ~np.isnan(series["a"] + series["b"])
        moments = {name: batch[name] for name in _PAIR_COLUMNS} | {
            "hours": shared_mask.sum(axis=1)
        }
        centred = {}
        for side, means in series.items():
            block_mean = means.sum(axis=1, where=shared_mask) / np.maximum(
                moments["hours"], 1
            )
            centred[side] = np.where(shared_mask, means - block_mean[:, None], 0)
            moments[f"mean_{side}"] = block_mean
            moments[f"min_{side}"] = means.min(
                axis=1, where=shared_mask, initial=np.inf
            )
            moments[f"max_{side}"] = means.max(
                axis=1, where=shared_mask, initial=-np.inf
            )
        for x, y in _PRODUCT_TERMS:
            moments[x + y] = np.einsum("ij,ij->i", centred[x], centred[y])
        yield pa.record_batch(moments)


def _to_dense_matrix(blocks: pa.StructArray) -> np.ndarray:
    """Build a matrix with one row per block and one column per hour; missing hours are NaN."""
    offsets = blocks.field("places")
    means = blocks.field("means")
    matrix = np.full((len(blocks), _BLOCK_HOURS), np.nan)
    matrix[offsets.value_parent_indices().to_numpy(), offsets.flatten().to_numpy()] = (
        means.flatten()
    )
    return matrix
