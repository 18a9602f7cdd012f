"""Anomaly detection on station-days, to find faults that no explicit rule covers.

Each station-day is described by signals derived from its counts, flags and report times. A single
multivariate Gaussian is fitted to all station-days, then refitted without the outliers so that
faults do not contaminate the baseline. A day's score is its Mahalanobis distance, which is high
both for an extreme signal and for an unusual combination of ordinary ones.
"""

import numpy as np
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import clamp, station
from docklens.functions.clock import day_start, micros_between, seconds_between
from docklens.models.fitting import to_feature_vector, weighted_sum
from docklens.operators.frames import with_column_once
from docklens.operators.scans import with_ranks
from docklens.sources.scratch import materialize, materialize_with_metrics

# Regularization added to each variance, as a fraction of the variance over all days. Without it,
# a signal that is constant on normal days would produce an infinite score.
_VARIANCE_FLOOR = 0.05


def _signal_expressions() -> dict[str, Column]:
    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    bikes = F.col("bikes_available")
    bike_type_total = F.col("mechanical_bikes") + F.col("electric_bikes")
    effective_capacity = F.greatest(F.max("capacity"), F.max(bikes), F.lit(1))
    installed, renting, returning = map(
        F.col, ["is_installed", "is_renting", "is_returning"]
    )
    report_age = seconds_between("last_reported", "collected_at")
    clock_rate = F.try_divide(
        micros_between(F.min("last_reported"), F.max("last_reported")),
        micros_between(F.min("collected_at"), F.max("collected_at")),
    )
    return {
        "fill": F.avg(bikes) / effective_capacity,
        "movement": F.stddev_pop(bikes) / effective_capacity,
        "electric_share": F.try_divide(F.sum("electric_bikes"), F.sum(bike_type_total)),
        "empty": fraction_where(station.is_empty()),
        "saturated": fraction_where(station.is_saturated()),
        "unusable_docks": F.avg(station.unusable_docks()) / effective_capacity,
        "overfull": fraction_where(station.unusable_docks() < 0),
        "types_mismatch": fraction_where(bike_type_total != bikes),
        "uninstalled": fraction_where(~installed),
        "closed": fraction_where(installed & ~renting & ~returning),
        "one_way": fraction_where(renting != returning),
        "open_but_uninstalled": fraction_where(~installed & (renting | returning)),
        "unreported": fraction_where(report_age.isNull()),
        "report_age": F.avg(F.log1p(F.abs(report_age))),
        "reported_in_future": fraction_where(report_age < 0),
        "clock_stall": F.when(clock_rate.isNotNull(), 1 - clamp(clock_rate, 0.0, 1.0)),
    }


def compute_station_day_signals(snapshots: DataFrame) -> DataFrame:
    """Compute signals per station and day. Usage signals are centred on the station's mean."""
    signals = _signal_expressions()
    station_days = snapshots.groupBy(
        "station_code", day_start().alias("day_bucket")
    ).agg(*[value.alias(name) for name, value in signals.items()])
    station_window = Window.partitionBy("station_code")
    centred_signals = {
        name: F.col(name) - F.avg(name).over(station_window)
        for name in ["fill", "movement", "electric_share", "empty", "saturated"]
    }
    return station_days.withColumns(centred_signals).fillna(0.0, list(signals))


def compute_fault_scores(
    snapshots: DataFrame, inlier_fraction: float = 0.9
) -> DataFrame:
    """Return ``fault_score``, 1-based ``fault_rank`` and ``main_signal`` for each station-day."""
    signal_names = list(_signal_expressions())
    station_days, metrics = materialize_with_metrics(
        compute_station_day_signals(snapshots), days=F.count("*")
    )
    mean = np.zeros(len(signal_names))
    covariance = np.eye(len(signal_names))
    if metrics["days"] > 1:
        mean, covariance = _compute_mean_and_covariance(station_days, signal_names)
    scale = np.sqrt(covariance.diagonal())
    scale[scale < 1e-9] = 1.0

    scored = _score_station_days(station_days, signal_names, mean, covariance, scale)
    if metrics["days"] > 2 * len(signal_names):
        threshold = scored.agg(
            F.percentile_approx("fault_score", inlier_fraction, 1000)
        ).scalar()
        inliers = materialize(scored.filter(F.col("fault_score") <= threshold))
        scored = _score_station_days(
            station_days,
            signal_names,
            *_compute_mean_and_covariance(inliers, signal_names),
            scale,
        )

    scores = scored.select("station_code", "day_bucket", "fault_score", "main_signal")
    return with_ranks(scores, [], fault_rank=-F.col("fault_score"))


def _compute_mean_and_covariance(
    station_days: DataFrame, signal_names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    vectors = station_days.select(to_feature_vector(signal_names).alias("signals"))
    summary = vectors.select(
        Summarizer.metrics("mean", "std").summary(F.col("signals"))
    ).first()[0]
    correlation = np.nan_to_num(
        Correlation.corr(vectors, "signals").first()[0].toArray()
    )
    stddev = summary["std"].toArray()
    return summary["mean"].toArray(), correlation * np.outer(stddev, stddev)


def _score_station_days(
    station_days: DataFrame,
    signal_names: list[str],
    mean: np.ndarray,
    covariance: np.ndarray,
    scale: np.ndarray,
) -> DataFrame:
    """Score with ZCA whitening, which keeps each coordinate closest to its original signal."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    whitening = (
        eigenvectors / np.sqrt(eigenvalues + _VARIANCE_FLOOR) @ eigenvectors.T / scale
    )
    deviations = F.array(
        *[F.abs(weighted_sum(row, signal_names, -row @ mean)) for row in whitening]
    )
    deviations_col = F.col("surprises")
    return with_column_once(station_days, "surprises", deviations).select(
        *station_days.columns,
        F.sqrt(
            sum(F.pow(deviations_col[index], 2) for index in range(len(signal_names)))
        ).alias("fault_score"),
        F.get(
            F.lit(signal_names),
            F.array_position(deviations_col, F.array_max(deviations_col)).cast("int")
            - 1,
        ).alias("main_signal"),
    )
