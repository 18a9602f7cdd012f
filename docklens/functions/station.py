"""Column expressions for station occupancy, service status and shared predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklens.functions import reusable
from docklens.functions.rounding import decimal_from_unscaled
from docklens.schemas import RATE_DECIMAL

# The status labels stored in the warehouse.
IN_SERVICE = "en_service"
CLOSED = "fermée"
OUT_OF_SERVICE = "hors_service"

OCCUPANCY_SCALE = 10_000

# Multiplying by this splits a double into two halves whose products are exact (Dekker, 1971).
_VELTKAMP_SPLIT_FACTOR = float(2**27 + 1)


@reusable
def occupancy_units() -> Column:
    """Return bikes / capacity in integer basis points, uncapped. Null unless capacity is positive.

    The ratio is a double, rounded half to even on its exact binary value: 1/32 gives 312, while
    1/160 gives 63 because its double is just above the tie. Scaling can round such a value to an
    exact tie, so ties are broken by the sign of the exactly computed scaling error.
    """
    capacity = F.col("capacity")
    ratio = F.try_divide(F.coalesce("bikes_available", F.lit(0)), capacity)
    scaled = ratio * OCCUPANCY_SCALE
    split_product = ratio * _VELTKAMP_SPLIT_FACTOR
    high = split_product - (split_product - ratio)
    error = (high * OCCUPANCY_SCALE - scaled) + (ratio - high) * OCCUPANCY_SCALE
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) * 0.25
    ).otherwise(0.0)
    return F.when(capacity > 0, F.rint(scaled + tie_correction).cast("long"))


@reusable
def occupancy_rate() -> Column:
    """Return occupancy as the stored decimal type. Rates of 10 or more overflow to null."""
    return decimal_from_unscaled(occupancy_units(), 4).try_cast(RATE_DECIMAL)


def fill() -> Column:
    """Return unrounded bikes / capacity, or null if capacity is zero or null."""
    return F.try_divide("bikes_available", "capacity")


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


@reusable
def station_status(closed_label: str = CLOSED) -> Column:
    """Derive the status: out of service unless installed, closed if rentals and returns are off."""
    return (
        F.when(~_is_true(F.col("is_installed")), OUT_OF_SERVICE)
        .when(F.col("is_renting") | F.col("is_returning"), IN_SERVICE)
        .otherwise(closed_label)
    )


def derived_columns(closed_label: str = CLOSED) -> dict[str, Column]:
    """Return the derived columns that the warehouse stores alongside the source fields."""
    return {
        "occupancy_rate": occupancy_rate(),
        "station_status": station_status(closed_label),
    }


def is_empty() -> Column:
    return F.col("bikes_available").eqNullSafe(0)


def is_saturated() -> Column:
    return F.col("docks_available").eqNullSafe(0)


def is_incoherent() -> Column:
    return _is_true(F.col("bikes_available") > F.col("capacity"))


def is_electric_only() -> Column:
    return _is_true((F.col("electric_bikes") > 0) & (F.col("mechanical_bikes") == 0))


def is_uninstalled() -> Column:
    return ~F.col("is_installed")


def is_open_for_rental() -> Column:
    return F.col("is_installed") & F.col("is_renting")


def unusable_docks() -> Column:
    """Return the number of docks that are neither occupied nor available."""
    return F.col("capacity") - F.col("bikes_available") - F.col("docks_available")
