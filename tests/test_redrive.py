"""Test reprocessing of quarantined messages after the validation rules change."""

import pytest

from docklens.ingest.load import load_message_batch
from docklens.ingest.redrive import reprocess_quarantine
from docklens.ingest.validation import Rules
from docklens.sources.warehouse import Warehouse
from tests.builders import at, make_message_batch, encode, make_snapshot
from tests.compare import assert_rows_equal, data_files, values

STRICT_RULES = Rules(extra=(("overfull", "bikes_available > capacity"),))
PAYLOADS = [
    make_snapshot("a", at(0), 21),
    make_snapshot("a", at(0), 3),
    make_snapshot("a", at(1), 22),
    make_snapshot("a", at(1), 23),
    make_snapshot("a ", at(0), 24),
    # Synthetic truncated message.
    b'{"station_code": "a',
]


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    load_message_batch(
        warehouse, make_message_batch(spark, PAYLOADS), rules=STRICT_RULES
    )
    return warehouse


def assert_redriven(warehouse: Warehouse) -> None:
    columns = ["station_code", "bikes_available"]
    assert_rows_equal(
        warehouse.history.read().select(*columns), [("a", 3), ("a", 22), ("a ", 24)]
    )
    assert_rows_equal(warehouse.latest.read().select(*columns), [("a", 22), ("a ", 24)])
    quarantined_df = warehouse.quarantine.read().select("msg_value", "reject_reason")
    assert_rows_equal(quarantined_df, [(PAYLOADS[-1], "malformed")])


@pytest.mark.parametrize("table", ["latest", "quarantine"])
def test_failed_redrive_can_be_retried_without_data_loss(spark, loaded, table):
    def fail_after_partial_write(version):
        spark.range(1).write.mode("append").parquet(version.path)
        raise OSError("lost")

    failing_warehouse = Warehouse(spark, loaded.folder.path)
    failing_table = getattr(failing_warehouse, table)
    failing_table.replace = lambda _: failing_table.versions.publish(
        fail_after_partial_write
    )
    with pytest.raises(OSError, match="lost"):
        reprocess_quarantine(failing_warehouse)
    assert loaded.quarantine.read().count() == 5
    reprocess_quarantine(loaded)
    assert_redriven(loaded)


def test_updated_reject_reason_is_preserved_after_later_loads(spark, loaded):
    reprocess_quarantine(loaded, Rules(max_code_length=1))
    load_message_batch(
        loaded, make_message_batch(spark, [PAYLOADS[-1], None], first_offset=5)
    )
    assert_rows_equal(
        loaded.quarantine.read().select("msg_offset", "msg_value", "reject_reason"),
        [
            (4, encode(PAYLOADS[4]), "too_long"),
            (5, PAYLOADS[5], "malformed"),
            (6, None, "malformed"),
        ],
    )
    old_partition = loaded.quarantine.folder / "received_date=2025-04-07"
    assert old_partition.path in loaded.superseded_folders()
