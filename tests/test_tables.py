"""Test stored tables, the imported archive, data freshness and scratch files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from docklens.operators.extent import measure_extent
from docklens.schemas import CAPTURED_HISTORY_SCHEMA, LONG, SNAPSHOT_KEY, STRING, schema
from docklens.sources.files import Folder
from docklens.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    materialize,
)
from docklens.sources.tables import OverwriteTable
from tests.builders import at, history, make_snapshot, stored
from tests.compare import assert_rows_equal, data_files, values

ID_SCHEMA = schema(id=LONG)
ALTERNATE_DAY_SNAPSHOTS = [
    make_snapshot("1", at(days=-days_ago)) for days_ago in range(0, 40, 2)
]


def test_empty_tables_are_readable_with_declared_schema(warehouse):
    warehouse.create()
    for table in warehouse.tables.values():
        assert table.read().select(*table.schema.names).schema == table.schema
        assert table.read().count() == 0


def test_create_rejects_schema_mismatch(spark, tmp_path):
    OverwriteTable(Folder(spark, tmp_path), ID_SCHEMA).create()
    with pytest.raises(ValueError, match="holds"):
        OverwriteTable(Folder(spark, tmp_path), schema(id=STRING)).create()


def test_failed_overwrite_preserves_previous_rows(spark, tmp_path):
    table = OverwriteTable(Folder(spark, tmp_path), ID_SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert_rows_equal(table.read(), spark.range(3))

    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), spark.range(1, 3))


def test_run_deletes_only_its_own_versions(spark, tmp_path):
    OverwriteTable(Folder(spark, tmp_path), ID_SCHEMA).replace(spark.range(1))
    table = OverwriteTable(Folder(spark, tmp_path), ID_SCHEMA)
    for size in [2, 3, 4]:
        table.replace(spark.range(size))
    assert [Path(path).name for path in table.versions.superseded()] == [
        "v000000001",
        "v000000003",
    ]


@pytest.mark.parametrize("dates", [3, 20])
def test_extent_covers_input_rows_and_excludes_later_rows(spark, dates):
    rows = ALTERNATE_DAY_SNAPSHOTS[:dates]
    extent = measure_extent(history(spark, rows), "collected_at")
    candidates_df = history(spark, [*rows, make_snapshot("1", at(microseconds=1))])
    assert (extent.rows, len(extent.dates)) == (dates, dates)
    assert candidates_df.filter(extent.covers("collected_at")).count() == dates


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_config_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == (folder / "missing").names() == []
    names = [" space ", "a, b", "date=2025-04-07", "é%20"]
    for name in names:
        (tmp_path / name).mkdir()
    assert folder.names() == names
