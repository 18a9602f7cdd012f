"""Test that task count, not task size, grows with the input, even with few configured partitions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.analytics.flows import hourly_flows
from docklens.ingest.enrichment import enrich
from docklens.models.imputation import impute_hours
from docklens.operators import keyed, series, sizing
from docklens.plans import compaction
from docklens.schemas import CAPTURED_HISTORY_SCHEMA
from tests.builders import at, history, make_snapshot, stored
from tests.compare import assert_rows_equal, data_files, rows


@pytest.fixture
def task_rows(monkeypatch) -> int:
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    return sizing.TASK_ROWS


def get_max_rows_per_task(df: DataFrame) -> int:
    with_task_id_df = df.select(F.spark_partition_id().alias("task"), *df.columns)
    return max(Counter(row.task for row in with_task_id_df.collect()).values())


def count_rows_by_write_task(folder: str) -> Counter:
    """Count the rows written by each task of a single write, keyed by the file's part number."""
    rows_per_task = Counter()
    for file in data_files(folder):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return rows_per_task


def test_compaction_writes_one_bounded_file_per_task(spark, warehouse):
    table = warehouse.history
    for minute in range(6):
        large_partition_rows = [
            make_snapshot(str(code), at(minute)) for code in range(100)
        ]
        small_partition_rows = [
            make_snapshot("1", at(minute, days=-days)) for days in range(1, 10)
        ]
        table.append(
            enrich(history(spark, large_partition_rows + small_partition_rows))
        )
    rows_before = rows(table.read())
    compaction.compact(table, file_rows=200)
    assert list(compaction.count_files_by_date(table).values()) == [1] * 9 + [3]
    rows_per_task = count_rows_by_write_task(table.folder.path)
    assert len(rows_per_task) == 12
    assert max(rows_per_task.values()) <= 250
    assert_rows_equal(table.read(), rows_before)


def test_large_batch_anti_join_has_bounded_task_size(spark, task_rows, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    new_rows_df = keyed.anti_join_existing(
        spark.range(3_000), spark.range(10), ["id"], 3_000
    )
    assert get_max_rows_per_task(new_rows_df) <= 2 * task_rows
    assert_rows_equal(new_rows_df, spark.range(10, 3_000))


def test_imputation_task_size_accounts_for_missing_hours(spark, task_rows):
    boundary_snapshots = [
        make_snapshot(str(code), at(hours=hour))
        for code in range(300)
        for hour in (0, 9)
    ]
    estimates_df = impute_hours(history(spark, boundary_snapshots))
    missing_hours_df = estimates_df.filter(F.isnull("actual_bikes")).select(
        F.input_file_name()
    )
    rows_per_file = Counter(file for (file,) in missing_hours_df.collect())
    assert rows_per_file.total() == 300 * 8
    assert max(rows_per_file.values()) <= 2 * task_rows


def test_lag_and_hourly_flows_have_bounded_task_size(spark, task_rows):
    bikes_by_minute = {50: 5, 55: 3, 60: 9}
    input_rows = [
        make_snapshot(str(code), at(minute), bikes_by_minute[minute])
        for code in range(900)
        for minute in bikes_by_minute
    ]
    snapshots_df = history(spark, input_rows)
    lagged_df = series.with_previous(
        series.with_slices(snapshots_df), ["bikes_available"]
    )
    flows_df = hourly_flows(snapshots_df)
    assert (
        max(get_max_rows_per_task(lagged_df), get_max_rows_per_task(flows_df))
        <= 2 * task_rows
    )
    assert_rows_equal(
        flows_df.drop("station_code"),
        [(at(0), 1, 2, 0, -2), (at(60), 1, 0, 6, 6)] * 900,
    )
