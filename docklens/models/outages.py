"""Predict next-day outages for stations that are in service."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import clamp, station
from docklens.functions.clock import DAY, day_start, timestamp_lit, shift
from docklens.models import fitting
from docklens.sources.scratch import materialize

log = logging.getLogger(__name__)


def outage_risk(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the outage risk for each day from ``cutoff`` that a station starts in service.

    Features cover unusable docks and the station's outage history, all as of the end of the
    previous day. The model is trained on the days before ``cutoff``.
    """
    unusable = F.when(
        F.col("is_installed"), F.greatest(station.unusable_docks(), F.lit(0))
    )
    station_days = snapshots.groupBy("station_code", day_start().alias("eve")).agg(
        F.bool_or(station.is_uninstalled()).alias("was_down"),
        F.max_by("is_installed", "collected_at").alias("ends_installed"),
        F.max_by(unusable, "collected_at").alias("unusable"),
        F.min(unusable).alias("least_unusable"),
        F.avg(unusable).alias("mean_unusable"),
    )

    station_window = Window.partitionBy("station_code").orderBy("eve")
    latest_unusable = F.col("unusable")
    was_down = F.col("was_down").cast("int")
    daily_change = latest_unusable - F.coalesce(
        F.lag(latest_unusable).over(station_window), "least_unusable"
    )
    outage_rate = (F.sum(was_down).over(station_window) + 0.5) / (
        F.count("*").over(station_window) + 5
    )
    features = {
        "unusable_docks": F.log1p(latest_unusable),
        "lost_since_yesterday": clamp(daily_change, 0, 3),
        "lost_today": clamp(latest_unusable - F.col("mean_unusable"), 0, 2),
        "lost_since_best": clamp(
            latest_unusable - F.min("mean_unusable").over(station_window), 0, 4
        ),
        "down_today": was_down,
        "outage_rate": F.log(outage_rate),
    }
    dataset = materialize(
        station_days.select(
            "station_code",
            "ends_installed",
            shift("eve", DAY).alias("day_bucket"),
            F.lead("eve").over(station_window).alias("next_day"),
            F.lead("was_down").over(station_window).alias("had_outage"),
            *[value.alias(name) for name, value in features.items()],
        ).filter(F.col("ends_installed") & (F.col("next_day") == F.col("day_bucket")))
    )

    is_training = shift("day_bucket", DAY) <= timestamp_lit(cutoff)
    risk = fitting.fit_logistic(
        dataset.filter(is_training), F.col("had_outage"), list(features)
    )
    predictions = dataset.filter(~is_training).select(
        "station_code", "day_bucket", "had_outage", risk.alias("risk")
    )
    log.info(
        "Risk of an outage: %s", fitting.evaluate_classifier(predictions, "had_outage")
    )
    return predictions
