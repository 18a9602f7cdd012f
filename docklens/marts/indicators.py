"""The eight network indicators. Each takes one warehouse table and returns a small report.

Column names match the network's dashboards. Time windows have an inclusive start and no upper
bound; for a point-in-time report, filter the input to that time first.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    MINUTE,
    as_utc,
    hour_of_day,
    hour_start,
    utc_midnight,
    is_at_or_after,
    utc_date,
)
from docklens.functions.rounding import (
    mean_of_hundredths,
    mean_rate_as_percentage,
    percentage,
)

OVERVIEW_WINDOW = 5 * MINUTE
CURVE_WINDOW = DAY
FLEET_WINDOW = DAY
PROBLEM_WINDOW = 7 * DAY
TREND_WINDOW = 7 * DAY
HEATMAP_WINDOW = 30 * DAY


def network_overview(
    latest: DataFrame, as_of: datetime, window: timedelta = OVERVIEW_WINDOW
) -> DataFrame:
    """Summarize recently seen stations in one row.

    Closed stations count as neither active nor out of service.
    """
    status = F.col("station_status")
    return latest.filter(is_at_or_after("collected_at", as_utc(as_of) - window)).agg(
        F.count("*").alias("total_stations"),
        F.count_if(status == station.IN_SERVICE).alias("stations_actives"),
        F.count_if(status == station.OUT_OF_SERVICE).alias("stations_hors_service"),
        F.count_if(station.is_empty()).alias("stations_vides"),
        F.count_if(station.is_saturated()).alias("stations_saturees"),
        F.sum("bikes_available").alias("total_velos_disponibles"),
        F.sum("mechanical_bikes").alias("total_velosmeca"),
        F.sum("electric_bikes").alias("total_veloselec"),
        F.sum("docks_available").alias("total_bornes_libres"),
        mean_rate_as_percentage("occupancy_rate").alias("taux_occupation_moyen_pct"),
    )


def top_saturated(
    ranking: DataFrame, limit: int = 10, window: timedelta = DAY
) -> DataFrame:
    """Return the most saturated stations from one ranking run over ``window``.

    The percentage of time saturated counts each snapshot as one minute, so it can exceed 100.
    """
    return (
        ranking.orderBy("rank_saturation", "station_code")
        .limit(limit)
        .select(
            "station_code",
            "station_name",
            (F.col("avg_occupancy_rate") * 100).alias("taux_occupation_moyen_pct"),
            F.col("saturation_minutes").alias("minutes_en_saturation"),
            percentage("saturation_minutes", F.lit(window // MINUTE)).alias(
                "pct_temps_sature"
            ),
            "rank_saturation",
        )
    )


def top_empty(ranking: DataFrame, limit: int = 10) -> DataFrame:
    """Return the stations with the fewest bikes on average from one ranking run."""
    return (
        ranking.orderBy("rank_availability", "station_code")
        .limit(limit)
        .select(
            "station_code",
            "station_name",
            F.col("avg_bikes_available").alias("velos_dispo_moyen"),
            F.col("empty_minutes").alias("minutes_a_vide"),
            "rank_availability",
        )
    )


def hourly_curve(
    hourly: DataFrame, as_of: datetime, window: timedelta = CURVE_WINDOW
) -> DataFrame:
    """Return network metrics for each hour starting in the window, weighting stations equally."""
    curve = (
        hourly.filter(is_at_or_after("hour_bucket", as_utc(as_of) - window))
        .groupBy("hour_bucket", hour_of_day("hour_bucket").alias("heure"))
        .agg(
            mean_of_hundredths("avg_bikes_available").alias("velos_dispo_moyen_reseau"),
            mean_rate_as_percentage("avg_occupancy_rate").alias("taux_occupation_pct"),
            F.sum("saturated_count").alias("nb_mesures_saturees"),
            F.sum("empty_count").alias("nb_mesures_vides"),
            F.count_distinct("station_code").alias("nb_stations_actives"),
        )
    )
    return curve.orderBy("hour_bucket")


def fleet_mix(
    snapshots: DataFrame, as_of: datetime, window: timedelta = FLEET_WINDOW
) -> DataFrame:
    """Return hourly mechanical and electric bike totals, summed over snapshots, not stations."""
    mechanical = F.sum("mechanical_bikes")
    electric = F.sum("electric_bikes")
    mix = (
        snapshots.filter(is_at_or_after("collected_at", as_utc(as_of) - window))
        .groupBy(hour_start().alias("heure"))
        .agg(
            mechanical.alias("total_mecaniques_dispo"),
            electric.alias("total_electriques_dispo"),
            (mechanical + electric).alias("total_velos_dispo"),
            percentage(electric, mechanical + electric).alias("pct_velos_electriques"),
            F.count_if(station.is_electric_only()).alias("stations_elec_only"),
        )
    )
    return mix.orderBy("heure")


def problem_stations(
    snapshots: DataFrame,
    as_of: datetime,
    window: timedelta = PROBLEM_WINDOW,
    limit: int = 20,
) -> DataFrame:
    """Return the stations most often out of service.

    Stations that were never out of service are excluded, even if they have inconsistent snapshots.
    """
    out_of_service_count = F.count_if(station.is_uninstalled())
    return (
        snapshots.filter(is_at_or_after("collected_at", as_utc(as_of) - window))
        .groupBy("station_code", "station_name")
        .agg(
            F.count("*").alias("total_snapshots"),
            out_of_service_count.alias("snapshots_hors_service"),
            F.count_if(station.is_incoherent()).alias("snapshots_incoherents"),
            percentage(out_of_service_count, F.count("*")).alias("pct_hors_service"),
            F.min("collected_at").alias("premier_snapshot"),
            F.max("collected_at").alias("dernier_snapshot"),
        )
        .filter(F.col("snapshots_hors_service") > 0)
        .orderBy(
            F.desc("pct_hors_service"), "station_code", F.asc_nulls_last("station_name")
        )
        .limit(limit)
    )


def daily_trend(
    daily: DataFrame, as_of: datetime, window: timedelta = TREND_WINDOW
) -> DataFrame:
    """Return network metrics for each day.

    The window is measured back from UTC midnight, so one week covers eight dates.
    """
    trend = (
        daily.filter(is_at_or_after("day_bucket", utc_midnight(as_of) - window))
        .groupBy(F.col("day_bucket").alias("jour"))
        .agg(
            mean_of_hundredths("avg_bikes_available").alias("velos_dispo_moyen"),
            mean_rate_as_percentage("avg_occupancy_rate").alias("taux_occupation_pct"),
            F.sum("saturated_count").alias("total_mesures_saturees"),
            F.sum("empty_count").alias("total_mesures_vides"),
            F.count_distinct("station_code").alias("nb_stations_suivies"),
        )
    )
    return trend.orderBy("jour")


def weekday_heatmap(
    hourly: DataFrame, as_of: datetime, window: timedelta = HEATMAP_WINDOW
) -> DataFrame:
    """Return network metrics by day of week (Sunday = 0) and hour of day."""
    day = utc_date("hour_bucket")
    heatmap = (
        hourly.filter(is_at_or_after("hour_bucket", as_utc(as_of) - window))
        .groupBy(
            (F.dayofweek(day) - 1).alias("num_jour"),
            hour_of_day("hour_bucket").alias("heure"),
        )
        .agg(
            _padded_day_name(F.min(day)).alias("jour_semaine"),
            mean_rate_as_percentage("avg_occupancy_rate").alias("taux_occupation_pct"),
            mean_of_hundredths("avg_bikes_available").alias("velos_dispo_moyen"),
        )
        .select(
            "jour_semaine",
            "num_jour",
            "heure",
            "taux_occupation_pct",
            "velos_dispo_moyen",
        )
    )
    return heatmap.orderBy("num_jour", "heure")


def _padded_day_name(day: Column) -> Column:
    return F.rpad(F.date_format(day, "EEEE"), len("Wednesday"), " ")
