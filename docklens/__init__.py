"""Bike-share station availability on Spark: feed ingestion, warehousing and analytics."""

__version__ = "0.1.0"
