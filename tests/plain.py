"""Shared pure-Python reference implementations for computing expected test results."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from statistics import fmean


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_station(snapshots: Iterable[dict]) -> dict[str, list[dict]]:
    """Group snapshots by station, oldest first."""
    sorted_snapshots = sorted(snapshots, key=lambda row: row["collected_at"])
    return group_rows(sorted_snapshots, lambda row: row["station_code"])


def hour_of(row: dict) -> datetime:
    return row["collected_at"].replace(minute=0, second=0, microsecond=0)


def day_of(row: dict) -> datetime:
    return hour_of(row).replace(hour=0)


def mean_bikes(rows: Iterable[dict]) -> float:
    return fmean(row["bikes_available"] for row in rows)


def get_latest_with_coordinates(snapshots: Iterable[dict]) -> dict[str, dict]:
    """Return the latest snapshot of each station, if that snapshot has valid coordinates."""

    def has_valid_coordinates(row: dict) -> bool:
        coords = (row["latitude"], row["longitude"])
        return (
            None not in coords
            and any(coords)
            and abs(coords[0]) <= 90
            and abs(coords[1]) <= 180
        )

    latest_by_station = {
        code: rows[-1] for code, rows in group_by_station(snapshots).items()
    }
    return {
        code: row
        for code, row in latest_by_station.items()
        if has_valid_coordinates(row)
    }


def great_circle_distance_m(origin: dict, destination: dict) -> float:
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(row: dict) -> tuple[float, float, float]:
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
    )
