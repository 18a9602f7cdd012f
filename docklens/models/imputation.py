"""Impute gaps in each station's hourly bike counts and measure the imputation error.

An estimate is the station's seasonal mean for that hour, adjusted by the residuals of the nearest
known hours on either side. How those residuals decay with distance is learned on synthetic gaps
masked in the known data. A separate holdout set of hours is used to measure the error.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.patterns import hourly_means
from docklens.functions.clock import (
    HOUR,
    NETWORK_ZONE,
    hour_of_day,
    interval_no,
    is_weekend,
    interval_start_from_index,
    to_local_time,
)
from docklens.models import fitting
from docklens.operators.frames import explode_range, total
from docklens.operators.sizing import split_scans, spread
from docklens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Masks repeat every 25 hours, so they rotate through all hours of the day. Bounds are inclusive.
_MASK_PERIOD_HOURS = 25
_HOLDOUT_RANGE = (0, 2)
_TRAINING_RANGE = (12, 14)


def impute_hours(snapshots: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Impute every held-out or missing hour between a station's first and last observations."""
    hour, known = F.col("hour"), F.col("known")
    phase = F.pmod(hour, F.lit(_MASK_PERIOD_HOURS))
    is_training = phase.between(*_TRAINING_RANGE) & known.isNotNull()

    local_time = to_local_time("hour_bucket", zone)
    seasonal_window = Window.partitionBy(
        "station_code", is_weekend(local_time), hour_of_day(local_time)
    )
    station_mean = F.coalesce(
        F.avg(known).over(Window.partitionBy("station_code")), F.lit(0.0)
    )
    station_hours = (
        _build_hourly_grid(snapshots)
        .withColumn(
            "known", F.when(~phase.between(*_HOLDOUT_RANGE), F.col("actual_bikes"))
        )
        .withColumn("level", station_mean)
        .withColumn(
            "usual",
            fitting.leave_one_out_mean(known, seasonal_window, F.col("level"), 1.0),
        )
    )

    observation = F.struct(hour, known, (known - F.col("usual")).alias("surprise"))
    for side, order in {"before": hour.asc(), "after": hour.desc()}.items():
        fill_window = Window.partitionBy("station_code").orderBy(order)
        nearest_known = F.last(F.when(known.isNotNull(), observation), True).over(
            fill_window
        )
        nearest_unmasked = F.last(
            F.when(known.isNotNull() & ~is_training, observation), True
        ).over(fill_window)
        station_hours = station_hours.withColumn(
            side, F.when(is_training, nearest_unmasked).otherwise(nearest_known)
        )

    features = _feature_expressions()
    gaps = materialize(
        station_hours.filter(is_training | known.isNull()).select(
            "station_code",
            "hour_bucket",
            "actual_bikes",
            "known",
            "usual",
            *[
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in features.items()
            ],
        )
    )
    seasonal_mean = F.col("usual")
    correction = fitting.fit_linear(
        gaps.filter(known.isNotNull()), known - seasonal_mean, list(features)
    )
    estimates = gaps.filter(known.isNull()).withColumn(
        "estimated_bikes", F.greatest(seasonal_mean + correction, F.lit(0.0))
    )
    errors = fitting.evaluate_regression(
        estimates, "actual_bikes", "estimated_bikes", "usual"
    )
    log.info(
        "Held-out RMSE %(estimated_bikes).3f, the usual value's %(usual).3f", errors
    )
    return estimates.select(
        "station_code", "hour_bucket", "actual_bikes", "estimated_bikes"
    )


def _build_hourly_grid(snapshots: DataFrame) -> DataFrame:
    """Build a dense grid from each station's first to last hour, partitioned by station.

    Partitions are sized to bound the rows per task. Each downstream window re-sorts its partition,
    so missing hours count toward that size.
    """
    with split_scans(snapshots.sparkSession, snapshots.count()):
        means = materialize(hourly_means(snapshots))
    means = means.withColumn("seen", interval_no("hour_bucket", HOUR))
    observed_hour = F.col("seen")
    spans = means.groupBy("station_code").agg(
        (F.max(observed_hour) - F.min(observed_hour) + 1).alias("hours")
    )
    row_count = spans.agg(total("hours")).first()[0]
    next_observed_hour = F.lead(observed_hour).over(
        Window.partitionBy("station_code").orderBy(observed_hour)
    )
    range_end = F.coalesce(next_observed_hour - 1, observed_hour)
    observed = spread(means, row_count, "station_code").withColumn("until", range_end)
    return explode_range(observed, "hour", observed_hour, F.col("until")).select(
        "station_code",
        "hour",
        interval_start_from_index("hour", HOUR).alias("hour_bucket"),
        F.when(F.col("hour") == observed_hour, F.col("mean_bikes")).alias(
            "actual_bikes"
        ),
    )


def _feature_expressions() -> dict[str, Column]:
    """Return features that decay with distance, so long gaps fall back to the seasonal mean."""
    hour = F.col("hour")
    before = F.col("before")
    after = F.col("after")
    lag_hours = hour - before["hour"]
    lead_hours = after["hour"] - hour

    def sum_decayed_residuals(decay: float) -> Column:
        residuals = [
            before["surprise"] * F.pow(decay, lag_hours),
            after["surprise"] * F.pow(decay, lead_hours),
        ]
        return sum(F.coalesce(residual, F.lit(0.0)) for residual in residuals)

    interpolated = F.try_divide(
        before["known"] * lead_hours + after["known"] * lag_hours,
        lag_hours + lead_hours,
    )
    interpolation_offset = (interpolated - F.col("usual")) * F.pow(
        0.9, F.least(lag_hours, lead_hours)
    )
    return {
        "brief_surprise": sum_decayed_residuals(0.4),
        "lasting_surprise": sum_decayed_residuals(0.85),
        "straight_line": interpolation_offset,
        "standing_still": F.when(
            before["known"] == after["known"], interpolation_offset
        ),
    }
