"""Reprocess quarantined messages after the validation rules change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import timestamp_lit, now
from docklens.ingest.load import store_readings
from docklens.ingest.validation import Rules, validate_messages, is_accepted
from docklens.operators.extent import Extent, measure_extent
from docklens.operators.frames import union_by_name
from docklens.operators.keyed import broadcast_if_small
from docklens.schemas import MESSAGE_POSITION_FIELDS, SNAPSHOT_KEY
from docklens.sources.scratch import materialize, materialize_with_metrics, workspace
from docklens.sources.warehouse import Warehouse


def reprocess_quarantine(warehouse: Warehouse, rules: Rules = Rules()) -> DataFrame:
    """Revalidate quarantined payloads against ``rules`` and load those that now pass.

    They are loaded like any batch: existing snapshots are kept, only a strictly newer reading
    updates the latest state, and the next refresh picks up the affected hours. As the last step,
    the quarantine is atomically replaced with the rows that are still rejected, so a failed
    redrive loses no data and is safe to retry. A redrive with no changes writes nothing. It must
    not run concurrently with a load.

    Returns one row per quarantined message, with its ``outcome``: ``appended``, ``duplicate``
    or ``rejected``.
    """
    loaded_at = now()
    quarantined = warehouse.quarantine.read().withColumnRenamed(
        "reject_reason", "old_reason"
    )
    with workspace(warehouse.spark, "redrive") as scratch_dir:
        validated, metrics = materialize_with_metrics(
            validate_messages(quarantined, rules).withColumn(
                "arrival_no", F.struct(*MESSAGE_POSITION_FIELDS)
            ),
            scratch_dir,
            changed=F.count_if(~F.col("reject_reason").eqNullSafe(F.col("old_reason"))),
        )
        accepted = validated.filter(is_accepted())
        rejected = validated.filter(~is_accepted())
        extent = measure_extent(accepted, "collected_at")
        store_readings(warehouse, accepted, extent, loaded_at)
        if metrics["changed"]:
            warehouse.quarantine.replace(rejected)
        rejected_outcomes = rejected.select(
            *MESSAGE_POSITION_FIELDS,
            F.lit("rejected").alias("outcome"),
            "reject_reason",
        )
        outcomes = union_by_name(
            rejected_outcomes, _load_outcomes(warehouse, accepted, extent, loaded_at)
        )
        return materialize(outcomes.fillna(False, ["became_latest"]))


def _load_outcomes(
    warehouse: Warehouse, loaded: DataFrame, extent: Extent, loaded_at: datetime
) -> DataFrame:
    """Derive each message's outcome from the load timestamps on the stored rows."""
    load_timestamp = timestamp_lit(loaded_at)
    first_arrivals = loaded.groupBy(*SNAPSHOT_KEY).agg(
        F.min("arrival_no").alias("first_no")
    )
    snapshots = (
        warehouse.history.read(extent.dates)
        .filter(extent.covers("collected_at"))
        .select(
            *SNAPSHOT_KEY, F.col("bikes_available").alias("stored_bikes"), "inserted_at"
        )
        .join(broadcast_if_small(first_arrivals, extent.rows), SNAPSHOT_KEY)
        .join(
            warehouse.latest.read().select(*SNAPSHOT_KEY, "updated_at"),
            SNAPSHOT_KEY,
            "left",
        )
    )
    is_first = F.col("arrival_no") == F.col("first_no")
    was_appended = is_first & (F.col("inserted_at") == load_timestamp)
    return loaded.join(snapshots, SNAPSHOT_KEY).select(
        *MESSAGE_POSITION_FIELDS,
        F.when(was_appended, "appended").otherwise("duplicate").alias("outcome"),
        *SNAPSHOT_KEY,
        "stored_bikes",
        (is_first & (F.col("updated_at") == load_timestamp)).alias("became_latest"),
    )
