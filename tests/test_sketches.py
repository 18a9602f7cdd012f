"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docklens.analytics import queries, sketches
from docklens.functions.clock import DAY
from tests.builders import at
from tests.compare import to_dicts, rows, read_table_rows
from tests.plain import group_by_station, day_of, group_rows


def assert_quantiles(
    actual: dict[float, float], sample: list[float], rank_error: float
) -> None:
    sample = sorted(sample)
    for probability, value in actual.items():
        lower_rank = bisect_left(sample, value)
        upper_rank = bisect_right(sample, value)
        assert lower_rank < upper_rank, "a quantile is a value that occurred"
        assert lower_rank <= (probability + rank_error) * len(sample) + 1
        assert upper_rank >= (probability - rank_error) * len(sample) - 1


def test_occupancy_quantiles(spark, data_dir):
    snapshots = read_table_rows(data_dir, "station_snapshots")
    rows_by_station = group_by_station(row for row in snapshots if row["capacity"])
    actual = rows(queries.approx_occupancy_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(rows_by_station)
    for code, count, p10, p50, p90 in actual:
        occupancy_rates = [
            row["bikes_available"] / row["capacity"] for row in rows_by_station[code]
        ]
        assert count == len(occupancy_rates)
        assert_quantiles({0.1: p10, 0.5: p50, 0.9: p90}, occupancy_rates, 0.01)


def test_report_age(spark, data_dir):
    rows_by_day = group_rows(read_table_rows(data_dir, "station_snapshots"), day_of)
    actual = rows(queries.approx_report_age(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(rows_by_day)
    for day, reported, unreported, *quantiles in actual:
        reported_rows = [row for row in rows_by_day[day] if row["last_reported"]]
        ages = [
            (row["collected_at"] - row["last_reported"]).total_seconds()
            for row in reported_rows
        ]
        assert (reported, unreported) == (len(ages), len(rows_by_day[day]) - len(ages))
        if ages:
            assert_quantiles(
                dict(zip([0.5, 0.95, 0.99], quantiles, strict=True)), ages, 0.001
            )
        else:
            assert quantiles == [None] * 3


def test_weekly_empty_stations(spark, data_dir):
    empty_codes_by_day = {
        day: [row["station_code"] for row in snapshots if row["bikes_available"] == 0]
        for day, snapshots in group_rows(
            read_table_rows(data_dir, "station_snapshots"), day_of
        ).items()
    }
    actual = rows(queries.approx_weekly_empty_stations(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(empty_codes_by_day)
    for day, snapshot_count, daily_estimate, weekly_estimate in actual:
        weekly_codes = {
            code
            for days_ago in range(7)
            for code in empty_codes_by_day.get(day - days_ago * DAY, [])
        }
        assert snapshot_count == len(empty_codes_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(empty_codes_by_day[day])), rel=0.05
        )
        assert weekly_estimate == pytest.approx(len(weekly_codes), rel=0.05)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    day = F.floor(F.col("id") / 100_000)
    snapshots_df = spark.range(300_000).select(
        (F.col("id") - day * 50_000).cast("string").alias("station_code"),
        F.timestamp_seconds(at(0).timestamp() + day * 86_400).alias("collected_at"),
        (day == 2).cast("int").alias("bikes_available"),
    )
    daily_df = sketches.empty_station_sketches(snapshots_df)
    assert all(len(row["stations"]) < 17_000 for row in to_dicts(daily_df))
    _, _, daily_estimates, weekly_estimates = zip(
        *sorted(rows(sketches.trailing_empty_stations(daily_df))), strict=True
    )
    assert daily_estimates == pytest.approx((100_000, 100_000, 0), rel=0.05)
    assert weekly_estimates == pytest.approx((100_000, 150_000, 150_000), rel=0.05)


def assert_heavy_hitters(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {key for key, _, _ in actual} >= {
        key for key in counts if counts[key] >= 0.02 * total
    }
    for key, estimate, reported_total in actual:
        assert counts[key] >= 0.015 * total
        assert abs(estimate - counts[key]) <= 0.005 * total
        assert reported_total == total


def test_heavy_hitters(spark, data_dir):
    keys = [row["msg_key"] for row in read_table_rows(data_dir, "station_messages")]
    counts = Counter(key for key in keys if key is not None)
    assert_heavy_hitters(rows(queries.heavy_hitter_keys(spark, data_dir)), counts)


def test_heavy_hitters_with_far_more_keys_than_counters(spark):
    row_id = F.col("id")
    key = F.when(row_id % 50 == 0, F.lit(b"\xff")).when(row_id % 70 == 1, F.lit(b""))
    messages_df = spark.range(140_000).select(
        key.otherwise(row_id.cast("string").cast("binary")).alias("msg_key")
    )
    counts = Counter(key for (key,) in rows(messages_df))
    assert_heavy_hitters(rows(sketches.find_heavy_hitters(messages_df)), counts)
