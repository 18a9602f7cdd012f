"""Audits of incoming data, before the load cleans or drops any records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import hour_start
from docklens.ingest.feed import PAGE_SIZE, record_code, parse_page_results
from docklens.operators.keyed import BROADCAST_ROWS
from docklens.schemas import MESSAGE_POSITION_FIELDS, PAYLOAD_FIELDS, SNAPSHOT_KEY
from docklens.sources.scratch import materialize, materialize_with_metrics


def audit_feed_cycles(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Report unreadable pages, missing keys, duplicates and completeness per collection cycle.

    Duplicate pages are dropped, keeping the first. A cycle is complete if its pages are readable
    and contiguous, and the last has fewer than ``page_size`` records. Records are projected to
    their station codes before the shuffle.
    """
    codes = F.col("codes")
    offset = F.col("page_offset")
    deduplicated_pages = (
        parse_page_results(pages)
        .withColumn("codes", F.transform("results", record_code))
        .groupBy("collected_at", "page_offset")
        .agg(F.count("*").alias("landed"), F.min_by(codes, "page_id").alias("codes"))
    )
    records = deduplicated_pages.select(
        "collected_at",
        "page_offset",
        "landed",
        F.array_size(codes).alias("size"),
        F.posexplode_outer(codes).alias("position", "code"),
    )
    is_first_in_page = F.coalesce("position", F.lit(0)) == 0
    page_count = F.count_if(is_first_in_page)
    unreadable_count = F.count_if(F.isnull("size"))
    is_contiguous = F.bool_and((offset >= 0) & (offset % page_size == 0)) & (
        F.max(offset) == (page_count - 1) * page_size
    )
    station_count = F.count_distinct("code")
    return records.groupBy("collected_at").agg(
        F.sum(F.when(is_first_in_page, F.col("landed"))).alias("landed_pages"),
        page_count.alias("used_pages"),
        unreadable_count.alias("unreadable_pages"),
        F.count("position").alias("records"),
        (F.count("position") - F.count("code")).alias("keyless_records"),
        station_count.alias("stations"),
        (F.count("code") - station_count).alias("repeated_records"),
        (
            (unreadable_count == 0)
            & is_contiguous
            & (F.max_by("size", offset) < page_size)
        ).alias("is_complete"),
    )


def rejections_by_hour(rejected: DataFrame) -> DataFrame:
    """Report message count, distinct keys and offset range per received hour and reject reason.

    Many keys suggest a feed change, while a single key suggests a faulty station. ``rejected``
    uses the quarantine schema. Redelivered messages are counted once.
    """
    hour = hour_start("received_at").alias("received_hour")
    return (
        rejected.select(hour, "reject_reason", "msg_key", *MESSAGE_POSITION_FIELDS)
        .distinct()
        .groupBy("received_hour", "reject_reason")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("msg_key").alias("message_keys"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def conflicting_resends(readings: DataFrame) -> DataFrame:
    """Find snapshots resent with a different payload. The load keeps only the first arrival."""

    def has_conflict(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return (F.min(col_name) != F.max(col_name)) | is_partly_null

    keyed_readings = readings.filter(
        (F.col("station_code") != "") & F.col("collected_at").isNotNull()
    )
    versions = materialize(
        _find_duplicate_candidates(keyed_readings)
        .groupBy(*SNAPSHOT_KEY, *PAYLOAD_FIELDS)
        .agg(
            F.count_distinct("arrival_no").alias("arrivals"),
            F.min("arrival_no").alias("arrival_no"),
        )
    )
    differing_fields = [
        F.when(has_conflict(name), name) for name in sorted(PAYLOAD_FIELDS)
    ]
    conflicts = (
        versions.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.count("*").alias("payloads"),
            F.min("arrival_no").alias("first_arrival_no"),
            F.concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter(F.col("payloads") > 1)
    )
    return (
        conflicts.join(versions.select(*SNAPSHOT_KEY, "arrival_no"), SNAPSHOT_KEY)
        .filter(F.col("arrival_no") > F.col("first_arrival_no"))
        .groupBy(*conflicts.columns)
        .agg(F.min("arrival_no").alias("first_conflict_no"))
        .select(
            *SNAPSHOT_KEY,
            "arrivals",
            "payloads",
            "first_arrival_no",
            "first_conflict_no",
            "differing_fields",
        )
    )


def _find_duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Return a superset of the readings whose key arrived more than once.

    If there are few such keys, a broadcast semi-join avoids shuffling the remaining readings.
    """
    fingerprint = F.xxhash64(*SNAPSHOT_KEY)
    duplicate_keys, metrics = materialize_with_metrics(
        readings.groupBy(fingerprint.alias("fingerprint"))
        .agg((F.min("arrival_no") < F.max("arrival_no")).alias("is_resent"))
        .filter("is_resent"),
        keys=F.count("*"),
    )
    if metrics["keys"] > BROADCAST_ROWS:
        return readings
    return readings.join(
        F.broadcast(duplicate_keys), fingerprint == F.col("fingerprint"), "left_semi"
    )
