"""One-hour-ahead models: a seasonal baseline, a bike count forecast and the risk of running empty.

Each model is trained on the hours before a cutoff and predicts the hours from the cutoff onward.
The features for an hour use only snapshots collected before it.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.patterns import hourly_means
from docklens.functions import clamp, station
from docklens.functions.clock import (
    HOUR,
    NETWORK_ZONE,
    hour_of_day,
    hour_start,
    timestamp_lit,
    is_weekend,
    shift,
    to_local_time,
)
from docklens.models import fitting
from docklens.sources.scratch import materialize

log = logging.getLogger(__name__)

_STATION_HOUR_KEY = ["station_code", "hour_bucket"]


def backtest_seasonal_baseline(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Return per-station errors of forecasting with the training mean by day type and hour."""
    is_training = F.col("hour_bucket") < timestamp_lit(cutoff)
    seasonal_window = Window.partitionBy(
        "station_code", is_weekend("hour_bucket"), hour_of_day("hour_bucket")
    )
    forecast = F.avg(F.when(is_training, F.col("mean_bikes"))).over(seasonal_window)
    error = F.col("error")
    return (
        hourly_means(snapshots)
        .withColumn("error", F.col("mean_bikes") - forecast)
        .filter(~is_training)
        .groupBy("station_code")
        .agg(
            F.count("*").alias("test_hours"),
            F.count(error).alias("forecast_hours"),
            F.avg(F.abs(error)).alias("mae"),
            fitting.root_mean_square(error).alias("rmse"),
        )
    )


def build_next_hour_dataset(
    snapshots: DataFrame, cutoff: datetime, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Build lag features, seasonal means and labels for station-hours whose prior hour has data."""
    station_hours = snapshots.groupBy(
        "station_code", hour_start().alias("hour_bucket")
    ).agg(
        F.avg("bikes_available").alias("actual_bikes"),
        F.bool_or(station.is_empty()).alias("ran_empty"),
        F.count("*").alias("reports"),
        F.max_by("bikes_available", "collected_at").alias("bikes"),
        F.max_by("docks_available", "collected_at").alias("docks"),
        F.max_by("capacity", "collected_at").alias("capacity"),
        F.max_by(station.is_open_for_rental(), "collected_at").alias("is_open"),
    )
    station_window = Window.partitionBy("station_code").orderBy("hour_bucket")
    lag_columns = [name for name in station_hours.columns if name != "station_code"]
    with_lags = (
        station_hours.withColumns(
            {f"last_{name}": F.lag(name).over(station_window) for name in lag_columns}
        )
        .filter(F.col("last_hour_bucket") == shift("hour_bucket", -HOUR))
        .withColumn("is_training", shift("hour_bucket", HOUR) <= timestamp_lit(cutoff))
    )

    local_time = to_local_time("hour_bucket", zone)
    seasonal_window = Window.partitionBy(
        "station_code", is_weekend(local_time), hour_of_day(local_time)
    )
    actual_bikes = F.col("actual_bikes")
    last_bikes = F.col("last_bikes")

    def seasonal_mean(value: Column, prior: Column) -> Column:
        return fitting.leave_one_out_mean(
            F.when(F.col("is_training"), value), seasonal_window, prior, 1.0
        )

    return with_lags.withColumns(
        {
            "usual_bikes": seasonal_mean(actual_bikes, last_bikes),
            "usual_change": seasonal_mean(actual_bikes - last_bikes, F.lit(0)),
            "usual_swing": seasonal_mean(F.abs(actual_bikes - last_bikes), F.lit(1)),
            "usually_empty": seasonal_mean(F.col("ran_empty").cast("int"), F.lit(0)),
        }
    )


def _materialize_features(
    station_hours: DataFrame, label_col: str, features: dict[str, Column]
) -> DataFrame:
    feature_columns = [
        value.cast("float").alias(name) for name, value in features.items()
    ]
    return materialize(
        station_hours.select(
            *_STATION_HOUR_KEY, "is_training", "last_bikes", label_col, *feature_columns
        )
    )


def forecast_bikes(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each hour's mean bike count as the last observed count plus a predicted change."""
    last_bikes = F.col("last_bikes")
    open_flag = F.col("last_is_open").cast("int")
    features = {
        "seasonal_change": F.col("usual_change") * open_flag,
        "feasible_change": clamp(
            F.col("usual_change"), -last_bikes, F.col("last_docks")
        )
        * open_flag,
        "pull_to_usual": (F.col("usual_bikes") - last_bikes) * open_flag,
        "pull_while_closed": (F.col("usual_bikes") - last_bikes) * (1 - open_flag),
        "momentum": last_bikes - F.col("last_actual_bikes"),
        "overcount": F.greatest(last_bikes - F.col("last_capacity"), F.lit(0)),
    }
    dataset = _materialize_features(
        build_next_hour_dataset(snapshots, cutoff), "actual_bikes", features
    )
    predicted_change = fitting.fit_linear(
        dataset.filter("is_training"),
        F.col("actual_bikes") - last_bikes,
        list(features),
    )
    forecast = dataset.filter(~F.col("is_training")).select(
        *_STATION_HOUR_KEY,
        "actual_bikes",
        last_bikes,
        F.greatest(last_bikes + predicted_change, F.lit(0.0)).alias("predicted_bikes"),
    )
    errors = fitting.evaluate_regression(
        forecast, "actual_bikes", "predicted_bikes", "last_bikes"
    )
    log.info(
        "Forecast RMSE %(predicted_bikes).3f, last count's %(last_bikes).3f", errors
    )
    return forecast


def empty_risk(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that a station starting an hour with bikes runs empty within it."""
    last_bikes = F.col("last_bikes")
    expected_bikes = F.greatest(last_bikes + F.col("usual_change"), F.lit(0))
    features = {
        "stock": F.log(last_bikes),
        "last_bike": 1 / last_bikes,
        "expected_stock": F.log1p(expected_bikes),
        "usual_stock": F.log1p("usual_bikes"),
        "swing": F.log1p("usual_swing"),
        "cover": F.least(expected_bikes / (1 + F.col("usual_swing")), F.lit(6)),
        "habit": F.sqrt("usually_empty"),
        "just_empty": F.col("last_ran_empty"),
        "open": F.col("last_is_open"),
        "size": F.log1p("last_capacity"),
        "sampling": F.log("last_reports"),
    }
    dataset = _materialize_features(
        build_next_hour_dataset(snapshots, cutoff).filter(last_bikes > 0),
        "ran_empty",
        features,
    )
    risk = fitting.fit_logistic(
        dataset.filter("is_training"), F.col("ran_empty"), list(features)
    )
    predictions = dataset.filter(~F.col("is_training")).select(
        *_STATION_HOUR_KEY, last_bikes, "ran_empty", risk.alias("risk")
    )
    log.info(
        "Risk of running empty: %s",
        fitting.evaluate_classifier(predictions, "ran_empty"),
    )
    return predictions
