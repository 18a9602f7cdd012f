"""Test the sliced operators against naive implementations that process the full dataset."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from docklens.functions.clock import MINUTE
from docklens.operators import series
from docklens.operators.components import connected_components
from docklens.operators.frames import explode_range
from docklens.operators.run_log import RunLog
from docklens.operators.scans import sampled_text_slice, with_ranks
from docklens.schemas import CYCLE_RUNS_SCHEMA, TIMESTAMP, LONG, SNAPSHOT_KEY, schema
from docklens.sources.capture import Capture
from tests.builders import at, frame
from tests.compare import assert_rows_equal, read_table_rows, values
from tests.plain import group_by_station


@pytest.fixture(scope="module", params=[2, 100, 10**6], ids="{} rows".format)
def sliced(request, spark, awkward_dir):
    """Slice the edge-case history finely for all stations, only for the densest, or just by day."""
    return series.with_slices(Capture(spark, awkward_dir).snapshots(), request.param)


@pytest.fixture(scope="module")
def stations(awkward_dir) -> dict[str, list[dict]]:
    return group_by_station(read_table_rows(awkward_dir, "station_snapshots"))


@pytest.mark.parametrize(
    ("size", "micros"), [(30_000, 10**6), (300_000, 10**5), (300_000, 1)]
)
def test_slice_size_is_bounded_under_station_skew(spark, size, micros):
    row_id = F.col("id")
    snapshots_df = spark.range(size).select(
        F.when(row_id % 3 == 0, 0)
        .otherwise(row_id % 1_000)
        .cast("string")
        .alias("station_code"),
        F.timestamp_micros(row_id * micros).alias("collected_at"),
    )
    slice_counts_df = (
        series.with_slices(snapshots_df, 500)
        .groupBy("station_code", "slice_no")
        .count()
    )
    assert max(values(slice_counts_df, "count")) <= 510
    assert slice_counts_df.filter("station_code <> '0'").count() == 999


def test_all_dense_stations_are_split(spark):
    snapshots_df = spark.range(1_200 * 60).select(
        (F.col("id") % 1_200).cast("string").alias("station_code"),
        F.timestamp_micros("id").alias("collected_at"),
    )
    slice_counts_df = (
        series.with_slices(snapshots_df, 50).groupBy("station_code", "slice_no").count()
    )
    assert max(values(slice_counts_df, "count")) <= 50


def test_steps_pair_consecutive_snapshots_within_max_gap(sliced, stations):
    expected = [
        (
            code,
            row["collected_at"],
            row["capacity"],
            previous["collected_at"],
            previous["capacity"],
        )
        for code, rows in stations.items()
        for previous, row in itertools.pairwise(rows)
        if row["collected_at"] - previous["collected_at"] <= 30 * MINUTE
    ]
    columns = [*SNAPSHOT_KEY, "capacity", "previous_collected_at", "previous_capacity"]
    assert_rows_equal(series.steps(sliced, ["capacity"]).select(*columns), expected)


def test_following_aggregates_match_unbounded_window(sliced):
    station_window = Window.partitionBy("station_code").orderBy("collected_at")
    following_min = F.min("inserted_at").over(
        station_window.rowsBetween(1, Window.unboundedFollowing)
    )
    actual_df = series.with_following_aggregates(sliced, least=(F.min, "inserted_at"))
    assert_rows_equal(actual_df, sliced.withColumn("least", following_min))


@pytest.mark.parametrize("find_runs", [series.runs, series.steady_runs])
def test_runs_group_consecutive_equal_values(sliced, stations, find_runs):
    expected = []
    for code, rows in stations.items():
        groups = itertools.groupby(rows, lambda row: row["station_name"])
        runs = [(name, [row["collected_at"] for row in run]) for name, run in groups]
        for (name, times), (_, next_times) in itertools.pairwise(
            [*runs, (None, [None])]
        ):
            expected.append(
                (code, name, times[0], times[-1], len(times), next_times[0])
            )
    assert_rows_equal(find_runs(sliced, ["station_name"]).drop("slice_no"), expected)


def test_strings_with_common_prefix_are_sliced_evenly_and_in_order(spark):
    codes_df = spark.range(5_000).select(
        F.concat(F.lit("station-é"), "id").alias("code")
    )
    slice_numbers = values(
        codes_df.orderBy("code"), sampled_text_slice("code", codes_df, 5_000, 200)
    )
    assert slice_numbers == sorted(slice_numbers)
    assert max(map(slice_numbers.count, set(slice_numbers))) <= 200


@pytest.mark.parametrize("slice_rows", [0, 20, 500, 900])
def test_ranks_match_window_rank(spark, slice_rows):
    value = F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.hash("id") % 50 / 4)
    numbers_df = spark.range(900).withColumn("group", F.col("id") % 2)
    sort_keys = {"rising": value, "falling": -value}
    expected = {
        name: F.rank().over(Window.partitionBy("group").orderBy(sort_key))
        for name, sort_key in sort_keys.items()
    }
    actual_df = with_ranks(numbers_df, ["group"], slice_rows, **sort_keys)
    assert_rows_equal(actual_df, numbers_df.withColumns(expected))


def test_explode_range_includes_both_bounds(spark):
    exploded_df = explode_range(
        spark.range(-2, 9), "number", F.lit(0), F.col("id"), chunk=4
    )
    assert_rows_equal(
        exploded_df, [(end, number) for end in range(9) for number in range(end + 1)]
    )


def test_with_next_run_finds_first_run_at_or_after_timestamp(spark):
    run_times = [at(0), at(1), at(1), at(5), at(17.5), at(days=3)]
    run_log = RunLog(
        frame(spark, [{"run_at": time} for time in run_times], CYCLE_RUNS_SCHEMA)
    )
    times = [
        *run_times,
        at(days=-9),
        at(1, microseconds=1),
        at(17),
        at(days=1),
        at(days=4),
    ]
    times_df = frame(spark, [{"time": time} for time in times], schema(time=TIMESTAMP))
    expected = [
        (time, 1 + sum(run_time < time for run_time in set(run_times)))
        for time in times
    ]
    assert_rows_equal(
        run_log.with_next_run(times_df, F.col("time"), "run_no"), expected
    )


def test_connected_components_span_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(1)
    edges, expected = [], []
    for graph, sizes in enumerate([[400], [2, 3, 50, 120]]):
        nodes = iter(rng.sample(range(10**6), sum(sizes)))
        for size in sizes:
            chain = list(itertools.islice(nodes, size))
            edges += [
                {"graph": graph, "a": a, "b": b} for a, b in itertools.pairwise(chain)
            ]
            expected += [(graph, node, min(chain)) for node in chain]
    actual_df = connected_components(
        frame(session, edges * 2, schema(graph=LONG, a=LONG, b=LONG))
    )
    assert_rows_equal(actual_df, expected)
    assert len(set(values(actual_df, "component"))) == 5
