"""Test models against reference solutions where available, otherwise by holdout accuracy."""

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from docklens.functions.clock import DAY, HOUR, timestamp_lit, interval_no, utc_midnight
from docklens.models import (
    demand,
    faults,
    fitting,
    imputation,
    next_hour,
    outages,
    profiles,
    queries,
)
from docklens.schemas import DOUBLE, BOOLEAN, schema
from docklens.sources.capture import CAPTURED_AT, Capture
from docklens.sources.files import Folder
from docklens.sources.tables import OverwriteTable
from tests.builders import at, frame, history, make_snapshot
from tests.compare import assert_rows_equal, to_dicts, rows, read_table_rows
from tests.plain import group_by_station, day_of, group_rows, hour_of, mean_bikes


def group_snapshots_by_bucket(data_dir: str, bucket_fn) -> dict[tuple, list[dict]]:
    """Group snapshots by station and time bucket (hour or day), oldest first."""
    return {
        (code, bucket): bucket_rows
        for code, series in group_by_station(
            read_table_rows(data_dir, "station_snapshots")
        ).items()
        for bucket, bucket_rows in group_rows(series, bucket_fn).items()
    }


def get_buckets_with_previous_snapshot(
    data_dir: str, bucket_fn, bucket_width, cutoff
) -> list[tuple]:
    """Pair buckets from the cutoff on with the prior bucket's last snapshot, skipping any without one."""
    buckets = group_snapshots_by_bucket(data_dir, bucket_fn)
    return [
        (code, bucket, bucket_rows, buckets[code, bucket - bucket_width][-1])
        for (code, bucket), bucket_rows in buckets.items()
        if bucket >= cutoff and (code, bucket - bucket_width) in buckets
    ]


def compute_station_profiles(data_dir: str) -> dict[str, list[float]]:
    hourly_rows = group_snapshots_by_bucket(
        data_dir, lambda row: row["collected_at"].hour if row["capacity"] else None
    )
    return {
        code: [
            fmean(
                row["bikes_available"] / row["capacity"]
                for row in hourly_rows[code, hour]
            )
            for hour in range(24)
        ]
        for code in {code for code, _ in hourly_rows}
        if all((code, hour) in hourly_rows for hour in range(24))
    }


def test_forecast_covers_all_hours_with_previous_hour_data(spark, awkward_dir):
    actual = rows(queries.forecast_bikes_next_hour(spark, awkward_dir))
    expected = [
        (code, hour, mean_bikes(bucket_rows), previous["bikes_available"])
        for code, hour, bucket_rows, previous in get_buckets_with_previous_snapshot(
            awkward_dir, hour_of, HOUR, queries.HOURLY_CUTOFF
        )
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] < 1_000 for row in actual)


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    forecast_df = queries.forecast_bikes_next_hour(spark, sample_dir)
    errors = fitting.evaluate_regression(
        forecast_df, "actual_bikes", "predicted_bikes", "last_bikes"
    )
    assert errors["predicted_bikes"] < 0.95 * errors["last_bikes"]


def test_empty_risk_covers_all_hours_starting_with_bikes(spark, awkward_dir):
    actual = rows(queries.predict_empty_risk(spark, awkward_dir))
    expected = [
        (
            code,
            hour,
            previous["bikes_available"],
            any(not row["bikes_available"] for row in bucket_rows),
        )
        for code, hour, bucket_rows, previous in get_buckets_with_previous_snapshot(
            awkward_dir, hour_of, HOUR, queries.HOURLY_CUTOFF
        )
        if previous["bikes_available"]
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_empty_risk_meets_auc_threshold_and_outperforms_constant_baseline(
    spark, sample_dir
):
    metrics = fitting.evaluate_classifier(
        queries.predict_empty_risk(spark, sample_dir), "ran_empty"
    )
    assert metrics["auc"] >= 0.85
    assert metrics["squared_error"] < metrics["constant_squared_error"]


def test_outage_risk_covers_all_days_starting_in_service(spark, awkward_dir):
    actual = rows(queries.predict_outage_risk(spark, awkward_dir))
    expected = [
        (code, day, not all(row["is_installed"] for row in bucket_rows))
        for code, day, bucket_rows, previous in get_buckets_with_previous_snapshot(
            awkward_dir, day_of, DAY, queries.DAILY_CUTOFF
        )
        if previous["is_installed"]
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_outage_risk_meets_auc_threshold(spark, large_dir):
    risks_df = queries.predict_outage_risk(spark, large_dir)
    assert fitting.evaluate_classifier(risks_df, "had_outage")["auc"] >= 0.7


@pytest.mark.parametrize(
    "model", [next_hour.forecast_bikes, next_hour.empty_risk, outages.outage_risk]
)
def test_predictions_have_no_future_data_leakage(spark, awkward_dir, model):
    cutoff, prediction_time = at(days=-4), at(days=-3)
    snapshots_df = Capture(spark, awkward_dir).snapshots()
    is_future = F.col("collected_at") >= timestamp_lit(prediction_time)
    perturbed_df = snapshots_df.withColumns(
        {
            name: F.when(is_future, F.lit(value)).otherwise(F.col(name))
            for name, value in {
                "bikes_available": 0,
                "capacity": 7,
                "is_installed": False,
            }.items()
        }
    )
    original_predictions, perturbed_predictions = (
        [
            (*row[:2], row[-1])
            for row in rows(model(df, cutoff))
            if row[1] <= prediction_time
        ]
        for df in [snapshots_df, perturbed_df]
    )
    assert original_predictions
    assert_rows_equal(original_predictions, perturbed_predictions, tolerance=1e-6)


def test_evaluate_classifier_returns_expected_metrics(spark):
    cases = [(0.1, False), (0.4, False), (0.4, True), (0.9, True)]
    risks = [{"risk": risk, "failed": failed} for risk, failed in cases]
    metrics = fitting.evaluate_classifier(
        frame(spark, risks, schema(risk=DOUBLE, failed=BOOLEAN)), "failed"
    )
    assert metrics == pytest.approx(
        {"auc": 3.5 / 4, "squared_error": 0.135, "constant_squared_error": 0.25}
    )


def is_held_out(hour) -> bool:
    return hour.timestamp() // 3_600 % 25 < 3


def test_imputation_fills_all_gaps_without_holdout_leakage(spark, awkward_dir):
    expected = []
    for code, series in group_by_station(
        read_table_rows(awkward_dir, "station_snapshots")
    ).items():
        means = {
            hour: mean_bikes(bucket_rows)
            for hour, bucket_rows in group_rows(series, hour_of).items()
        }
        for step in range((max(means) - min(means)) // HOUR + 1):
            hour = min(means) + step * HOUR
            if is_held_out(hour) or hour not in means:
                expected.append((code, hour, means.get(hour)))
    snapshots_df = Capture(spark, awkward_dir).snapshots()
    actual_df = imputation.impute_hours(snapshots_df)
    assert_rows_equal(actual_df.drop("estimated_bikes"), expected)
    assert all(0 <= row["estimated_bikes"] < 1_000 for row in to_dicts(actual_df))

    holdout_offset = F.when(interval_no("collected_at", HOUR) % 25 < 3, 50).otherwise(0)
    perturbed_df = snapshots_df.withColumn(
        "bikes_available", F.col("bikes_available") + holdout_offset
    )
    assert_rows_equal(
        imputation.impute_hours(perturbed_df).drop("actual_bikes"),
        actual_df.drop("actual_bikes"),
    )


def test_imputation_outperforms_station_mean_baseline(spark, sample_dir):
    training_rows = [
        {"station_code": code, "bikes_available": mean_bikes(bucket_rows)}
        for (code, hour), bucket_rows in group_snapshots_by_bucket(
            sample_dir, hour_of
        ).items()
        if not is_held_out(hour)
    ]
    rows_by_station = group_rows(training_rows, lambda row: row["station_code"])
    station_means = {
        code: mean_bikes(hourly_rows) for code, hourly_rows in rows_by_station.items()
    }
    errors = [
        (estimate - actual, station_means.get(code, 0) - actual)
        for code, _, actual, estimate in rows(
            queries.impute_missing_hours(spark, sample_dir)
        )
        if actual is not None
    ]
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error <= 0.7 * baseline_error


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, sample_dir, tmp_path
):
    table = OverwriteTable(Folder(spark, tmp_path), profiles.CENTROIDS_SCHEMA)
    actual = rows(
        profiles.cluster_stations(Capture(spark, sample_dir).snapshots(), table)
    )
    codes, points, clusters, distances = map(np.array, zip(*actual, strict=True))
    expected = compute_station_profiles(sample_dir)
    assert sorted(codes) == sorted(expected)
    assert points == pytest.approx(np.array([expected[code] for code in codes]))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert np.array([row[-1] for row in sorted(rows(table.read()))]) == pytest.approx(
        centroids
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    assert (distances**2).sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_few_distinct_profiles_share_clusters_and_yield_no_principal_components(
    spark, tmp_path
):
    bike_counts = {"a": 2, "b": 2, "c": 18}
    full_day_rows = [
        make_snapshot(code, at(hours=hour), bike_counts[code])
        for code in bike_counts
        for hour in range(24)
    ]
    snapshots_df = history(spark, [*full_day_rows, make_snapshot("partial", at(0))])
    table = OverwriteTable(Folder(spark, tmp_path), profiles.CENTROIDS_SCHEMA)
    cluster_by_station = {
        row[0]: row[2] for row in rows(profiles.cluster_stations(snapshots_df, table))
    }
    assert cluster_by_station.keys() == bike_counts.keys()
    assert cluster_by_station["a"] == cluster_by_station["b"] != cluster_by_station["c"]
    assert profiles.compute_principal_components(snapshots_df).isEmpty()


def test_pattern_components_match_svd(spark, data_dir):
    points = np.array(list(compute_station_profiles(data_dir).values()))
    _, singular_values, components = np.linalg.svd(points - points.mean(axis=0))
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            index + 1,
            hour,
            loading * np.sign(max(components[index], key=abs)),
            variance_ratios[index],
        )
        for index in range(3)
        for hour, loading in enumerate(components[index])
    ]
    assert_rows_equal(
        queries.daily_pattern_components(spark, data_dir), expected, tolerance=1e-7
    )


def test_trends_match_least_squares_fit(spark, data_dir):
    expected = []
    for code, series in group_by_station(
        read_table_rows(data_dir, "station_snapshots")
    ).items():
        rows_by_day = group_rows(series, day_of)
        design_matrix = np.array(
            [
                [1, (d - utc_midnight(CAPTURED_AT)).days, d.weekday() >= 5]
                for d in rows_by_day
            ]
        )
        if len(rows_by_day) >= 7 and len(set(design_matrix[:, 2])) == 2:
            bikes = np.array(
                [mean_bikes(day_rows) for day_rows in rows_by_day.values()]
            )
            weights = np.linalg.lstsq(design_matrix, bikes)[0]
            expected.append(
                (
                    code,
                    len(rows_by_day),
                    *weights,
                    (design_matrix @ weights - bikes).std(),
                )
            )
    assert expected
    assert_rows_equal(
        queries.station_trend_fit(spark, data_dir), expected, tolerance=1e-7
    )


def test_injected_faults_rank_first(spark):
    rng = random.Random(1)
    injected_faults = {
        ("3", 4): {"electric_bikes": 40},
        ("8", 2): {"last_reported": at(days=-30)},
        ("12", 7): {"is_returning": False},
    }
    snapshots = [
        make_snapshot(str(station_id), at(days=day, hours=hour), rng.randint(2, 18))
        | injected_faults.get((str(station_id), day), {})
        for station_id in range(20)
        for day in range(10)
        for hour in range(24)
    ]
    scores = to_dicts(
        faults.compute_fault_scores(history(spark, snapshots)).orderBy("fault_rank")
    )
    top_faults = {
        (row["station_code"], (row["day_bucket"] - at(0)).days) for row in scores[:3]
    }
    assert len(scores) == 200
    assert top_faults == injected_faults.keys()
    assert scores[2]["fault_score"] > 3 * scores[3]["fault_score"]


def test_lost_rentals_extrapolate_observed_rate(spark):
    """Demand is one rental every ten minutes, and one station is empty on alternate days."""
    snapshots = [
        make_snapshot(
            code, at(10 * step, days=day, hours=8), 0 if is_empty else 15 - step
        )
        for day in range(28)
        for code, is_empty in [("stocked", False), ("dry", day % 2)]
        for step in range(13)
    ]
    estimates = to_dicts(demand.compute_unmet_demand(history(spark, snapshots)))
    actual = {row["station_code"]: row for row in estimates}
    assert (actual["stocked"]["lost_rentals"], actual["stocked"]["advice"]) == (
        0,
        "none",
    )
    assert actual["dry"]["empty_hours"] == pytest.approx(14 * 2)
    assert actual["dry"]["lost_rentals"] == pytest.approx(14 * 12)
    assert (actual["dry"]["lost_returns"], actual["dry"]["advice"]) == (0, "add_bikes")
