"""Entry points that train and apply each model on a capture's snapshot history.

Models evaluated on held-out data log their metrics at INFO level.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklens.functions.clock import DAY, utc_midnight
from docklens.models import demand, faults, imputation, next_hour, outages, profiles
from docklens.sources.capture import CAPTURED_AT, Capture
from docklens.sources.scratch import create_scratch_folder
from docklens.sources.tables import OverwriteTable

# The hourly models are tested on the last four days and the daily model on the last week.
HOURLY_CUTOFF = utc_midnight(CAPTURED_AT) - 4 * DAY
DAILY_CUTOFF = utc_midnight(CAPTURED_AT) - 7 * DAY


def seasonal_baseline_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
) -> DataFrame:
    """Backtest each station's seasonal mean, the baseline for the hourly bike forecasts."""
    return next_hour.backtest_seasonal_baseline(
        Capture(spark, data_dir).snapshots(), cutoff
    )


def forecast_bikes_next_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
) -> DataFrame:
    """Forecast each station's mean bike count one hour ahead, for every hour from the cutoff."""
    return next_hour.forecast_bikes(Capture(spark, data_dir).snapshots(), cutoff)


def predict_empty_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
) -> DataFrame:
    """Predict the probability that a station with bikes runs empty within the next hour."""
    return next_hour.empty_risk(Capture(spark, data_dir).snapshots(), cutoff)


def predict_outage_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = DAILY_CUTOFF
) -> DataFrame:
    """Predict the probability that an in-service station has an outage the next day."""
    return outages.outage_risk(Capture(spark, data_dir).snapshots(), cutoff)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five clusters by daily occupancy profile and store the centroids."""
    centroids_table = OverwriteTable(
        create_scratch_folder(spark, "centres"), profiles.CENTROIDS_SCHEMA
    )
    return profiles.cluster_stations(
        Capture(spark, data_dir).snapshots(), centroids_table
    )


def daily_pattern_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the stations' daily occupancy profiles."""
    return profiles.compute_principal_components(Capture(spark, data_dir).snapshots())


def station_trend_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Fit each station's linear trend in bike count, controlling for the weekend effect."""
    return profiles.fit_station_trends(Capture(spark, data_dir).snapshots(), as_of)


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing hours, plus held-out hours used to measure the error."""
    return imputation.impute_hours(Capture(spark, data_dir).snapshots())


def learn_station_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all station-days by anomaly score against a fitted model of normal behaviour."""
    return faults.compute_fault_scores(Capture(spark, data_dir).snapshots())


def estimate_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns that each station lost while it was empty or full."""
    return demand.compute_unmet_demand(Capture(spark, data_dir).snapshots())
