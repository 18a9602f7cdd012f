"""Tests for column expressions against pure-Python reference calculations."""

import itertools
import math
import random
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from docklens.functions import clock, station
from docklens.functions.parsing import iso_instant
from docklens.functions.rounding import rounded_ratio
from docklens.schemas import BOOLEAN, FLAG_FIELDS, TIMESTAMP, INT, LONG, STRING, schema
from tests.builders import at, frame
from tests.compare import rows, values

STOCK_SCHEMA = schema(bikes_available=INT, capacity=INT)


def tuples_to_df(spark, cases, df_schema):
    return frame(
        spark,
        [dict(zip(df_schema.names, case, strict=True)) for case in cases],
        df_schema,
    )


def test_occupancy_matches_python_float_rounding(spark):
    capacities = [*range(1, 330), 800, 4_000, 20_000, 32_767]
    cases = [
        (bikes, capacity)
        for capacity in capacities
        for bikes in range(-5, capacity + 6)
    ]
    actual = values(
        tuples_to_df(spark, cases, STOCK_SCHEMA), station.occupancy_units() / 10_000
    )
    assert actual == [round(bikes / capacity, 4) for bikes, capacity in cases]


def test_occupancy_rate_rounding_and_edge_cases(spark):
    cases = {
        (1, 32): Decimal("0.0312"),
        (3, 32): Decimal("0.0938"),
        (1, 160): Decimal("0.0063"),
        (3, 160): Decimal("0.0187"),
        (33, 32): Decimal("1.0312"),
        (None, 32): Decimal(0),
        (5, 0): None,
        (5, -1): None,
        (5, None): None,
        (10, 1): None,
        (2**31 - 1, 1): None,
    }
    assert values(
        tuples_to_df(spark, cases, STOCK_SCHEMA), station.occupancy_rate()
    ) == list(cases.values())


def test_status_treats_null_flag_as_false(spark):
    cases = list(itertools.product([True, False, None], repeat=3))
    flags_df = tuples_to_df(spark, cases, schema(**dict.fromkeys(FLAG_FIELDS, BOOLEAN)))
    status_by_flags = dict(
        zip(cases, values(flags_df, station.station_status()), strict=True)
    )
    assert {status_by_flags[case] for case in cases if not case[0]} == {"hors_service"}
    assert {status_by_flags[case] for case in cases if case[0] and any(case[1:])} == {
        "en_service"
    }
    assert {
        status_by_flags[case] for case in cases if case[0] and not any(case[1:])
    } == {"fermée"}


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratios_are_exact_and_rounded_half_up_once(spark, places):
    rng = random.Random(places)
    cases = [
        (201, 200),
        (5_000, 100_010_000),
        (1, 20),
        (1, 20_000),
        (0, 7),
        (2**62, 10**14 + 1),
    ]
    cases += [(rng.randrange(10**6), rng.randrange(1, 4_000)) for _ in range(2_000)]
    actual = values(
        tuples_to_df(spark, cases, schema(a=LONG, b=LONG)),
        rounded_ratio("a", "b", places),
    )
    unscaled_values = [
        math.floor(Fraction(a, b) * 10**places + Fraction(1, 2)) for a, b in cases
    ]
    assert actual == [Decimal(value).scaleb(-places) for value in unscaled_values]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    operands_df = tuples_to_df(
        spark, [(1, 0), (1, None), (None, 1)], schema(a=LONG, b=LONG)
    )
    assert values(operands_df, rounded_ratio("a", "b", 2)) == [None] * 3


def test_iso_instant_requires_full_date_and_time(spark):
    cases = {
        "2025-04-07T00:10:00Z": at(10),
        "2025-04-07T02:10:00+02:00": at(10),
        "2025-04-06T20:40:00-0330": at(10),
        "2025-04-07T00:10:00": at(10),
        "2025-04-07T00:10:00.000001+00:00": at(10, microseconds=1),
        "20250407T001000Z": at(10),
        "20250407T021000,25+0200": at(10, seconds=0.25),
        "2025-04-07T00:10:00,5Z": at(10, seconds=0.5),
        **dict.fromkeys(["20250407", "20250407T0010Z", "2025-04-07T00:10:00,Z"]),
        **dict.fromkeys(
            [None, "", "2025", "10:00:00", "2025-04-07", "now", "not a date"]
        ),
        **dict.fromkeys(
            ["2025-02-30T10:00:00Z", "2025-04-07T25:00:00Z", "2025-04-07T00:10:00Z\n"]
        ),
    }
    input_df = tuples_to_df(spark, zip(cases), schema(text=STRING))
    assert dict(zip(cases, values(input_df, iso_instant("text")), strict=True)) == cases


def test_time_buckets_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        at(0),
        at(microseconds=-1),
        at(119),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    buckets_df = tuples_to_df(
        spark, zip(timestamps), schema(collected_at=TIMESTAMP)
    ).select(
        clock.hour_start(),
        clock.day_start(),
        clock.utc_date(),
        clock.hour_of_day(),
        clock.is_weekend(),
    )
    assert rows(buckets_df) == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            clock.utc_midnight(ts),
            ts.date(),
            ts.hour,
            ts.weekday() >= 5,
        )
        for ts in timestamps
    ]


def test_local_time_skips_an_hour_at_dst_start(spark):
    dst_start = datetime(2025, 3, 30, 1, tzinfo=UTC)
    timestamps_df = tuples_to_df(
        spark, zip([dst_start - clock.MICROSECOND, dst_start]), schema(time=TIMESTAMP)
    )
    assert values(
        timestamps_df,
        clock.hour_of_day(clock.to_local_time("time", clock.NETWORK_ZONE)),
    ) == [1, 3]
