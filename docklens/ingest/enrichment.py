"""Derive columns from a reading's counts and flags, for batch or streaming DataFrames."""

from pyspark.sql import DataFrame

from docklens.functions import station


def enrich(readings: DataFrame, closed_label: str = station.CLOSED) -> DataFrame:
    """Add ``occupancy_rate`` and ``station_status`` as the warehouse stores them."""
    return readings.withColumns(station.derived_columns(closed_label))


def with_state_columns(readings: DataFrame) -> DataFrame:
    """Add occupancy, status and state flags to readings that may be invalid.

    Occupancy is a double here because invalid readings can produce any magnitude or sign.
    """
    return readings.withColumns(
        {
            "occupancy_rate": station.occupancy_units() / station.OCCUPANCY_SCALE,
            "station_status": station.station_status(),
            "is_empty": station.is_empty(),
            "is_saturated": station.is_saturated(),
            "is_incoherent": station.is_incoherent(),
            "is_electric_only": station.is_electric_only(),
        }
    )
