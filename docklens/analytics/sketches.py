"""Approximate aggregations. Each task builds a fixed-size sketch, and only sketches are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    day_start,
    interval_no,
    seconds_between,
    interval_start_from_index,
)
from docklens.schemas import BINARY, TIMESTAMP, LONG, schema

EMPTY_STATION_SKETCHES_SCHEMA = schema(
    day_bucket=TIMESTAMP, empty_snapshots=LONG, stations=BINARY
)


def occupancy_quantiles(snapshots: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate each station's p10, p50 and p90 occupancy over its full history."""
    quantiles = F.percentile_approx(
        station.fill(), [0.1, 0.5, 0.9], round(1 / rank_error)
    )
    return (
        snapshots.filter(F.col("capacity") > 0)
        .groupBy("station_code")
        .agg(
            F.count("*").alias("snapshots"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
        )
    )


def report_age(snapshots: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate daily percentiles of station report age at collection time."""
    age = seconds_between("last_reported", "collected_at")
    quantiles = F.percentile_approx(age, [0.5, 0.95, 0.99], round(1 / rank_error))
    quantile_cols = ["p50_seconds", "p95_seconds", "p99_seconds"]
    return snapshots.groupBy(day_start().alias("day_bucket")).agg(
        F.count("last_reported").alias("reported"),
        F.count_if(F.isnull("last_reported")).alias("unreported"),
        *[quantiles[i].alias(name) for i, name in enumerate(quantile_cols)],
    )


def empty_station_sketches(snapshots: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a daily HyperLogLog sketch of the stations that ran empty.

    At 14 bits of precision, a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    empty_station = F.when(station.is_empty(), F.col("station_code"))
    return snapshots.groupBy(day_start().alias("day_bucket")).agg(
        F.count(empty_station).alias("empty_snapshots"),
        F.hll_sketch_agg(empty_station, precision_bits).alias("stations"),
    )


def trailing_empty_stations(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct empty stations per day and trailing week using only the daily sketches."""
    is_current_day = F.col("age") == 0
    sketch = F.col("stations")
    window_end_day = interval_start_from_index(
        interval_no("day_bucket", DAY) + F.col("age"), DAY
    )
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(window_end_day.alias("day_bucket"))
        .agg(
            F.max(F.when(is_current_day, F.col("empty_snapshots"))).alias(
                "empty_snapshots"
            ),
            F.max(F.when(is_current_day, F.hll_sketch_estimate(sketch))).alias(
                "stations_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias("stations_week"),
        )
        .filter(F.col("empty_snapshots").isNotNull())
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.02, max_error: float = 0.002
) -> DataFrame:
    """Find keys with at least ``min_share`` of the keyed messages, to within ``max_error``.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count, so
    there are no false negatives, regardless of key cardinality.
    """
    threshold = min_share - max_error
    num_candidates = int(1 / (threshold - max_error)) + 1
    num_counters = int(3.5 / max_error)
    top_k = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_messages"))
        .select(F.inline("top"), "total_messages")
        .filter(F.col("count") >= F.col("total_messages") * threshold)
        .select(F.unhex("item"), "count", "total_messages")
        .toDF("msg_key", "messages", "total_messages")
    )
