"""Spatial queries over a capture's snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from docklens.sources.capture import Capture
from docklens.spatial import correlation, neighbours, overflow, transfers


def nearest_available_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each empty or full station, find the three nearest that have a bike or a free dock."""
    return neighbours.find_nearest_available(Capture(spark, data_dir).snapshots())


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of bike availability between nearby stations."""
    return correlation.compute_neighbour_correlation(
        Capture(spark, data_dir).snapshots()
    )


def shortage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones of neighbouring stations that ran empty in the same hour."""
    return neighbours.shortage_zones(Capture(spark, data_dir).snapshots())


def overflow_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pressure on each station from returns diverted by saturated neighbours."""
    return overflow.compute_overflow_pressure(Capture(spark, data_dir).snapshots())


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from nearly full to nearly empty stations, matching closest pairs first."""
    return transfers.match_rebalancing_pairs(Capture(spark, data_dir).snapshots())
