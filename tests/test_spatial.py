"""Test the iterative spatial algorithms against reference solutions."""

import random

import numpy as np
import pytest

from docklens.sources.capture import Capture
from docklens.spatial import neighbours, overflow, transfers
from tests.builders import at, history, make_snapshot, stored, write_capture
from tests.compare import (
    assert_matches_spec,
    assert_rows_equal,
    spy_on_row_counts,
    rows,
    read_table_rows,
)
from tests.plain import (
    group_by_station,
    great_circle_distance_m,
    get_latest_with_coordinates,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a grid of stations to force distance ties, with a third of them at one location."""
    rng = random.Random(1)
    snapshots = []
    for station_id in rng.sample(range(10_000), 240):
        grid_row, grid_col = (
            (0, 0) if station_id % 3 == 0 else (rng.randrange(7), rng.randrange(7))
        )
        coordinates = {
            "latitude": 44 + grid_row * 0.003,
            "longitude": 1 + grid_col * 0.004,
        }
        for minute in [0, 60]:
            bikes = rng.choice([0, 0, 4, 10, 16, 20])
            snapshots.append(
                stored(make_snapshot(str(station_id), at(minute), bikes, **coordinates))
            )
    return write_capture(
        tmp_path_factory.mktemp("crowded"), station_snapshots=snapshots
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def map_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_overflow_pressure_matches_linear_system_solution(spark, map_dir):
    snapshots = read_table_rows(map_dir, "station_snapshots")
    stations = get_latest_with_coordinates(snapshots)
    rows_by_station = group_by_station(snapshots)
    adjacency = np.array(
        [
            [
                a is not b and great_circle_distance_m(a, b) <= 500
                for b in stations.values()
            ]
            for a in stations.values()
        ]
    )
    degree = adjacency.sum(axis=1)
    full_rate = np.array(
        [
            np.mean([not row["docks_available"] for row in rows_by_station[c]])
            for c in stations
        ]
    )
    transition_matrix = 0.85 * adjacency * full_rate / np.maximum(degree, 1)
    pressure = np.linalg.solve(
        np.eye(len(stations)) - transition_matrix, np.ones(len(stations))
    )

    actual_df = overflow.compute_overflow_pressure(Capture(spark, map_dir).snapshots())
    assert pressure.max() > 1
    assert_rows_equal(
        actual_df,
        zip(stations, degree, full_rate, pressure, strict=True),
        tolerance=1e-4,
    )


def compute_greedy_matching(snapshots: list[dict]) -> list[tuple]:
    stations = get_latest_with_coordinates(snapshots)
    active_stations = [
        row for row in stations.values() if row["is_installed"] and row["capacity"]
    ]
    donors = [
        row
        for row in active_stations
        if row["bikes_available"] * 5 >= row["capacity"] * 4
    ]
    receivers = [
        row for row in active_stations if row["bikes_available"] * 5 <= row["capacity"]
    ]
    candidates = [
        (
            round(great_circle_distance_m(donor, receiver)),
            donor["station_code"],
            receiver["station_code"],
        )
        for donor in donors
        for receiver in receivers
        if great_circle_distance_m(donor, receiver) <= 1_000
    ]
    imbalance = {
        code: abs(row["bikes_available"] - row["capacity"] // 2)
        for code, row in stations.items()
    }
    expected, matched_codes = [], set()
    for distance, *pair in sorted(candidates):
        if matched_codes.isdisjoint(pair):
            matched_codes.update(pair)
            expected.append((*pair, distance, min(imbalance[code] for code in pair)))
    assert expected
    return expected


def test_rebalancing_pairs_match_greedy_reference(spark, map_dir):
    expected = compute_greedy_matching(read_table_rows(map_dir, "station_snapshots"))
    assert_rows_equal(
        transfers.match_rebalancing_pairs(Capture(spark, map_dir).snapshots()), expected
    )


def test_component_exceeding_task_size_yields_same_pairs(
    spark, crowded_dir, monkeypatch
):
    rows_per_pass = spy_on_row_counts(monkeypatch, transfers, "_mutual_best")
    actual_df = transfers.match_rebalancing_pairs(
        Capture(spark, crowded_dir).snapshots(), sweep_rows=100
    )
    assert_rows_equal(
        actual_df,
        compute_greedy_matching(read_table_rows(crowded_dir, "station_snapshots")),
    )
    assert rows_per_pass


def test_long_chain_with_increasing_distances_is_matched_in_one_pass(
    spark, monkeypatch
):
    rows_per_pass = spy_on_row_counts(monkeypatch, transfers, "connected_components")
    latitudes = np.cumsum(np.linspace(0.001, 0.008, 2_000))
    chain = [
        make_snapshot(f"{n:04}", at(0), n % 2 * 20, latitude=latitudes[n])
        for n in range(2_000)
    ]
    assert_rows_equal(
        transfers.match_rebalancing_pairs(history(spark, chain)),
        compute_greedy_matching(chain),
    )
    assert len(rows_per_pass) == 1


def test_colocated_stations_are_treated_as_neighbours(spark, crowded_dir):
    snapshots_df = Capture(spark, crowded_dir).snapshots()
    nearest_df = neighbours.find_nearest_available(snapshots_df)
    assert assert_matches_spec("nearest_available_stations", nearest_df, crowded_dir)
    assert assert_matches_spec(
        "shortage_zones", neighbours.shortage_zones(snapshots_df), crowded_dir
    )


def build_morning_snapshots(spark, stations: dict[str, tuple[int, float, float]]):
    """Build three weekday mornings, ten weeks back, from each station's (bikes, latitude, longitude)."""
    snapshots = [
        make_snapshot(
            code,
            at(days=day - 70, hours=7),
            bikes,
            latitude=latitude,
            longitude=longitude,
        )
        for code, (bikes, latitude, longitude) in stations.items()
        for day in range(3)
    ]
    return history(spark, snapshots)


def build_station_cluster(
    prefix: str, size: int, bikes: int, latitude: float, longitude: float
) -> dict:
    """Build a northward line of stations with equal bike counts, about half a metre apart."""
    return {
        f"{prefix}{n}": (bikes, latitude + n * 5e-6, longitude) for n in range(size)
    }
