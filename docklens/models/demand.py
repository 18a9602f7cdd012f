"""Estimate the rentals and returns lost because a station was empty or full.

Demand is censored: it is only observed while a station can serve it. The demand rate is estimated
over that time, per station, day type and local hour, then applied to the time the station was
empty or full. Where a station has little served time for an hour, the rate shrinks toward a prior
based on the station's overall demand and the network's daily profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.flows import (
    REBALANCING_MIN_JUMP,
    count_decrease,
    count_increase,
)
from docklens.functions.clock import (
    HOUR,
    NETWORK_ZONE,
    hour_of_day,
    is_weekend,
    micros,
    micros_between,
    to_local_time,
)
from docklens.operators.keyed import broadcast_if_small
from docklens.operators.series import steps, with_slices
from docklens.sources.scratch import materialize

_SLOT_KEY = ["kind", "is_weekend", "hour"]
_SLOT_COUNT = 2 * 2 * 24


def compute_exposure(snapshots: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Sum observed trips, served hours and blocked hours per station, demand kind and time slot.

    An interval with a shortage at only one endpoint counts as half blocked. Rebalancing intervals
    and time when the station was closed to that kind of demand count as neither served nor blocked.
    """
    is_operational = F.col("is_installed") & (F.col("capacity") > 0)
    flagged = with_slices(snapshots).withColumns(
        {
            "rents": is_operational & F.col("is_renting"),
            "takes": is_operational & F.col("is_returning"),
        }
    )
    hours = micros_between("previous_collected_at", "collected_at") / micros(HOUR)

    def aggregate_exposure(
        kind: str, trips: Column, availability_col: str, open_col: str
    ) -> Column:
        stayed_open = F.col(open_col) & F.col(f"previous_{open_col}")
        blocked_fraction = (
            sum(
                (F.col(name) == 0).cast("int")
                for name in [availability_col, f"previous_{availability_col}"]
            )
            / 2
        )
        measures = {
            "trips": trips,
            "served": hours * (1 - blocked_fraction),
            "blocked": hours * blocked_fraction,
        }
        sums = [
            F.sum(F.when(stayed_open, measure)).alias(name)
            for name, measure in measures.items()
        ]
        return F.struct(F.lit(kind).alias("kind"), *sums)

    rentals = count_decrease("bikes_available")
    returns = count_increase("bikes_available")
    exposure_by_kind = F.array(
        aggregate_exposure("rentals", rentals, "bikes_available", "rents"),
        aggregate_exposure("returns", returns, "docks_available", "takes"),
    )
    return (
        steps(flagged, ["bikes_available", "docks_available", "rents", "takes"])
        .filter(rentals + returns < REBALANCING_MIN_JUMP)
        .withColumn("local_time", to_local_time("previous_collected_at", zone))
        .groupBy(
            "station_code",
            is_weekend("local_time").alias("is_weekend"),
            hour_of_day("local_time").alias("hour"),
        )
        .agg(exposure_by_kind.alias("kinds"))
        .select("station_code", "is_weekend", "hour", F.inline("kinds"))
        .filter(F.col("trips").isNotNull())
    )


def compute_unmet_demand(
    snapshots: DataFrame, prior_hours: float = 3.0, loss_threshold: float = 0.05
) -> DataFrame:
    """Return observed and lost trips, blocked hours and advice to add bikes or docks per station.

    ``prior_hours`` is the served time at which a slot's observed and prior rates have equal weight.
    ``advice`` is given when the lost fraction of rental or return demand exceeds ``loss_threshold``.
    """
    exposure = materialize(compute_exposure(snapshots))
    trips = F.col("trips")
    served = F.col("served")
    blocked = F.col("blocked")
    network_rates = exposure.groupBy(*_SLOT_KEY).agg(
        F.coalesce(F.try_divide(F.sum(trips), F.sum(served)), F.lit(0.0)).alias(
            "network_rate"
        )
    )
    station_kind_window = Window.partitionBy("station_code", "kind")
    network_rate = F.col("network_rate")
    station_factor = (F.sum(trips).over(station_kind_window) + 1) / (
        F.sum(served * network_rate).over(station_kind_window) + 1
    )
    smoothed_rate = (trips + prior_hours * station_factor * network_rate) / (
        served + prior_hours
    )

    def sum_for_kind(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value).otherwise(0))

    def exceeds_loss_threshold(kind: str) -> Column:
        lost = F.col(f"lost_{kind}")
        return lost > loss_threshold * (lost + F.col(f"observed_{kind}"))

    advice = (
        F.when(
            exceeds_loss_threshold("rentals") & exceeds_loss_threshold("returns"),
            "add_bikes_and_docks",
        )
        .when(exceeds_loss_threshold("rentals"), "add_bikes")
        .when(exceeds_loss_threshold("returns"), "add_docks")
        .otherwise("none")
    )
    return (
        exposure.join(broadcast_if_small(network_rates, _SLOT_COUNT), _SLOT_KEY)
        .withColumn("lost", smoothed_rate * blocked)
        .groupBy("station_code")
        .agg(
            sum_for_kind("rentals", trips).alias("observed_rentals"),
            sum_for_kind("rentals", blocked).alias("empty_hours"),
            sum_for_kind("rentals", F.col("lost")).alias("lost_rentals"),
            sum_for_kind("returns", trips).alias("observed_returns"),
            sum_for_kind("returns", blocked).alias("full_hours"),
            sum_for_kind("returns", F.col("lost")).alias("lost_returns"),
        )
        .withColumn("advice", advice)
    )
