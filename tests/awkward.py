"""Generate a synthetic capture of edge cases. All malformed text is made up for the tests.

Values are drawn from very short lists, so ties are common, and timestamps fall on or a microsecond
either side of the jobs' thresholds. The data is skewed: one station has a third of the rows.
"""

import random
from datetime import timedelta
from pathlib import Path

from docklens.functions.clock import DAY, HOUR, MICROSECOND, MINUTE
from docklens.schemas import STATION_FIELDS
from docklens.sources.capture import CAPTURED_AT
from tests import builders
from tests.builders import (
    encode,
    make_message,
    page,
    make_reading,
    record,
    make_snapshot,
    stored,
)

CODES = [
    "7",
    "07",
    "7 ",
    "7b",
    "7B",
    "é",
    "ｚ",
    "🚲",
    "1234567890",
    *map(str, range(100, 115)),
]
NAMES = [None, "", "Gare", "gare", "Gare ", 'Quai "d\'Été"\t\\', "🚲" * 200, "ｚ"]
GAPS = [5 * MINUTE] * 4 + [15 * MINUTE] * 4 + [30 * MINUTE] * 3
GAPS += [
    30 * MINUTE + MICROSECOND,
    30 * MINUTE - MICROSECOND,
    90 * MINUTE,
    2 * HOUR,
    6 * HOUR,
]
TOWN_COORDINATES = [(44.0, 0.0), (44.0, 0.0), (-16.5, 180.0), (89.995, 10.0)]
INVALID_COORDINATES = [(None, None), (0.0, 0.0), (91.0, 0.0), (44.0, None)]
OUTAGE_WINDOW = (CAPTURED_AT - 50 * HOUR, CAPTURED_AT - 47 * HOUR)

BAD_FIELDS = [
    {"station_code": None},
    {"station_code": ""},
    {"station_code": "12345678901"},
    {"station_name": "x" * 201},
    {"capacity": -1},
    {"capacity": 1, "bikes_available": 10},
    {"capacity": 2**31 - 1},
    {"bikes_available": -3},
    {"bikes_available": 2**31 - 1},
    {"bikes_available": None},
    {"electric_bikes": 32_768},
    {"is_renting": None},
    {"collected_at": None},
]
BAD_MEMBERS = [
    {"station_code": 7},
    {"station_name": ["x"]},
    {"bikes_available": "5"},
    {"capacity": 20.5},
    {"capacity": 2**31},
    {"is_installed": 1},
    {"latitude": "44"},
    {"collected_at": "10:00:00"},
    {"collected_at": ""},
    {"collected_at": "2025-02-30T10:00:00Z"},
    {"last_reported": "soon"},
    {"last_reported": ""},
    {"last_reported": "2025-04-07T10:00:00"},
    {"fault": {"deep": [1, 2]}},
]
BAD_VALUES = [
    None,
    b"",
    b"null",
    b"{}",
    b"[1]",
    b'"ping"',
    b"{bad",
    b'{"station_code": "\xe9"}',
]
BAD_BODIES = [
    None,
    "",
    "<html>Down</html>",
    "{}",
    '{"results": null}',
    '{"results": [{"a"',
    "[]",
]
BAD_RECORDS = [
    {"stationcode": ""},
    {"stationcode": None},
    {"stationcode": " "},
    {"name": None},
    {"duedate": ""},
    {"duedate": "unknown"},
    {"ebike": "8"},
    {"ebike": -8.7},
    {"capacity": "abc"},
    {"capacity": ""},
    {"mechanical": 2**31},
    {"is_renting": "oui"},
    {"is_installed": True},
    {"coordonnees_geo": None},
    {"coordonnees_geo": {"lat": 44}},
]


def write_edge_case_capture(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    series = [row for code in CODES for row in _generate_station_series(rng, code)]
    snapshots = [
        stored(
            row, snapshot_id=index, inserted_at=row["collected_at"] + _random_delay(rng)
        )
        for index, row in enumerate(series)
        if rng.random() < 0.9
    ]
    deliveries = _generate_deliveries(rng, series)
    return builders.write_capture(
        folder,
        station_snapshots=snapshots,
        station_state=_generate_state(rng, snapshots),
        station_readings=_with_duplicates(rng, _generate_readings(rng, deliveries)),
        station_messages=_with_duplicates(rng, _generate_messages(rng, deliveries)),
        feed_pages=_generate_pages(rng),
        cycle_runs=[
            {
                "run_id": index,
                "run_at": CAPTURED_AT - cycles_ago * 5 * MINUTE,
                "attempt_no": 1,
            }
            for index, cycles_ago in enumerate(
                [0, 0, 1, 3, 11, 13, 14, 14, 40, 290, 600]
            )
        ],
    )


def _random_delay(rng: random.Random) -> timedelta:
    return rng.choice([-5, 0, 5, 5, 5, 10, 15, 24 * 60]) * MINUTE


def _place(rng: random.Random) -> tuple:
    if rng.random() < 0.1:
        return rng.choice(INVALID_COORDINATES)
    latitude, longitude = rng.choice(TOWN_COORDINATES)
    if rng.random() < 0.7:
        latitude += rng.uniform(-0.004, 0.004)
        longitude = (longitude + rng.uniform(-0.006, 0.006) + 180) % 360 - 180
    return latitude, longitude


def _generate_station_series(rng: random.Random, code: str) -> list[dict]:
    """Generate one station's snapshots in reverse time order from around the end of the capture."""
    is_hot_key = code == CODES[0]
    collected_at = CAPTURED_AT + rng.choice(
        [-DAY, -10 * MINUTE, -5 * MINUTE, 0 * MINUTE, 5 * MINUTE]
    )
    bike_counts = rng.choice(
        [[0, 0, 0, 1], [0, 1, 3, 16, 20, 32, 33], [3], [0, 16, 32, 32]]
    )
    samplers = {
        "bikes": (0.4, lambda: rng.choice(bike_counts)),
        "name": (0.02, lambda: rng.choice(NAMES)),
        "capacity": (0.02, lambda: rng.choice([0, 20, 20, 32, 32, 160])),
        "flags": (0.1, lambda: [rng.random() < 0.8 for _ in range(3)]),
        "place": (0.02, lambda: _place(rng)),
        "report": (
            0.15,
            lambda: rng.choice(
                [None, collected_at, collected_at + HOUR, CAPTURED_AT - 9 * DAY]
            ),
        ),
    }
    state = {name: sample() for name, (_, sample) in samplers.items()}
    rows = []
    for _ in range(2_500 if is_hot_key else rng.choice([1, 2, 60, 300, 400, 400])):
        state |= {
            name: sample()
            for name, (probability, sample) in samplers.items()
            if rng.random() < probability
        }
        electric_bikes = rng.choice([0, state["bikes"] // 2, state["bikes"]])
        row = make_snapshot(
            code, collected_at, state["bikes"], capacity=state["capacity"]
        ) | {
            "station_name": state["name"],
            "electric_bikes": electric_bikes,
            "mechanical_bikes": state["bikes"] - electric_bikes + (rng.random() < 0.02),
            "last_reported": state["report"],
        }
        row.update(
            zip(
                ["is_installed", "is_renting", "is_returning"],
                state["flags"],
                strict=True,
            )
        )
        row.update(zip(["latitude", "longitude"], state["place"], strict=True))
        if not OUTAGE_WINDOW[0] < collected_at < OUTAGE_WINDOW[1]:
            rows.append(row)
        collected_at -= (
            MINUTE if is_hot_key and rng.random() < 0.9 else rng.choice(GAPS)
        )
    return rows


def _generate_deliveries(rng: random.Random, series: list[dict]) -> list[dict]:
    """Return recent and a few late snapshots, roughly in order, with duplicates and invalid rows."""
    deliveries = []
    for row in series:
        if row["collected_at"] > CAPTURED_AT - 12 * HOUR or rng.random() < 0.01:
            deliveries.append(row)
            if rng.random() < 0.15:
                deliveries.append(
                    row | rng.choice([{}, {"bikes_available": 9}, {"latitude": None}])
                )
            if rng.random() < 0.1:
                deliveries.append(
                    row | rng.choice(BAD_FIELDS) | rng.choice([{}, *BAD_FIELDS])
                )
    deliveries.append(make_snapshot("new", CAPTURED_AT + 2 * DAY))
    return sorted(
        deliveries,
        key=lambda row: (row["collected_at"] or CAPTURED_AT) + _random_delay(rng),
    )


def _generate_readings(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    def sample_received_at(row: dict):
        return min(
            (row["collected_at"] or CAPTURED_AT) + rng.choice([0, 5]) * MINUTE,
            CAPTURED_AT,
        )

    return [
        make_reading(index * 50_000, row, received_at=sample_received_at(row))
        for index, row in enumerate(deliveries)
    ]


def _generate_messages(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    valid_json = encode(make_snapshot("odd", CAPTURED_AT))
    payloads = [
        row | rng.choice(BAD_MEMBERS) if rng.random() < 0.1 else row
        for row in deliveries
    ]
    payloads += [
        *BAD_VALUES,
        valid_json + b" tail",
        valid_json + valid_json,
        b"[" + valid_json + b"]",
        b" " + valid_json + b"\n",
    ]
    return [
        make_message(2**40 + 3 * index, payload)
        for index, payload in enumerate(payloads)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_state(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    sorted_snapshots = sorted(snapshots, key=lambda row: row["collected_at"])
    latest_by_station = {row["station_code"]: row for row in sorted_snapshots}
    overrides = [
        {},
        {"station_name": "Renamed"},
        {"collected_at": CAPTURED_AT - 3 * DAY},
        {"collected_at": CAPTURED_AT + DAY},
        dict.fromkeys(STATION_FIELDS[2:]),
        {"capacity": 1, "bikes_available": 50},
    ]
    sampled_rows = [row for row in latest_by_station.values() if rng.random() < 0.85]
    return [
        row | overrides[index % len(overrides)]
        for index, row in enumerate(sampled_rows)
    ] + [make_snapshot("retired", CAPTURED_AT - 40 * DAY)]


def _generate_pages(rng: random.Random) -> list[dict]:
    def generate_record():
        fields = record(rng.choice(CODES), rng.choice([0, 5, 20]))
        if rng.random() < 0.2:
            fields |= rng.choice(BAD_RECORDS)
        if rng.random() < 0.1:
            del fields[rng.choice(list(fields))]
        return fields if rng.random() < 0.95 else rng.choice([None, 3, [], "text"])

    layouts = [
        [(0, 100), (100, 7)],
        [(0, 100), (100, 0)],
        [(0, 100)],
        [(0, 100), (200, 7)],
        [(100, 7)],
        [(0, 9), (0, None)],
        [(0, None), (0, 9)],
        [(offset, None) for offset in range(0, 1_000, 100)],
    ]
    pages = []
    for cycle, layout in enumerate(layouts):
        cycle_time = CAPTURED_AT - cycle * (20 * MINUTE + MICROSECOND)
        for offset, page_size in layout:
            malformed_body = BAD_BODIES[len(pages) % len(BAD_BODIES)]
            body = (
                malformed_body
                if page_size is None
                else [generate_record() for _ in range(page_size)]
            )
            pages.append(page(2**62 + len(pages), body, cycle_time, offset))
    rng.shuffle(pages)
    return pages
