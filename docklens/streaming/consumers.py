"""The loader and the two event monitors, run as independent consumers of one topic.

All messages for a station are in the same partition, and no result depends on ordering across
stations. Partition interleaving and relative consumer lag therefore do not affect the results.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.ingest.load import check_for_load
from docklens.ingest.validation import checked_as_readings, with_message_position
from docklens.operators.frames import union_by_name, total
from docklens.session import run_concurrently
from docklens.sources.logs import transform_once
from docklens.sources.scratch import workspace
from docklens.sources.topics import Topic
from docklens.sources.warehouse import Warehouse
from docklens.streaming.loader import Loader
from docklens.streaming.stations import StatusChangeMonitor, UnusualReadingMonitor


class Consumers:
    """Three consumers, each with its own tables and checkpoint in the warehouse folder."""

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        monitors_dir = warehouse.folder / "monitors"
        self.warehouse = warehouse
        self.loader = Loader(warehouse)
        self.changes = StatusChangeMonitor(
            spark, (monitors_dir / "status_changes").path
        )
        self.unusual = UnusualReadingMonitor(
            spark, (monitors_dir / "unusual_readings").path
        )

    def drain(self, topic: Topic) -> None:
        """Process each consumer's backlog. A failure in one does not stop the others.

        Decoding dominates the cost, so a batch needed by several consumers is decoded only once.
        """
        spark = self.warehouse.spark
        validate = partial(check_for_load, rules=self.loader.rules)
        with workspace(spark, "decoded") as scratch:
            validated = transform_once(topic.stream(spark), validate, scratch)
            readings = validated.transform(checked_as_readings)
            run_concurrently(
                spark,
                lambda: self.loader.drain_checked(validated),
                lambda: self.changes.drain(readings),
                lambda: self.unusual.drain(readings),
            )

    def by_key(self, published: DataFrame) -> DataFrame:
        """Summarise the consumers' stored output for each message key in ``published``."""
        one = F.lit(1)
        key = F.col("msg_key").cast("string")
        offset = F.col("msg_offset")
        warehouse = self.warehouse
        published, rejected = (
            messages.withColumn("station_code", key)
            for messages in (published, warehouse.quarantine.read())
        )
        changes, anomalies = (
            with_message_position(monitor.result())
            for monitor in (self.changes, self.unusual)
        )

        def select_metrics(df: DataFrame, **columns: Column) -> DataFrame:
            return df.withColumns(columns).select("station_code", *columns)

        def agg_max(name: str) -> Column:
            return F.max(name).alias(name)

        return (
            union_by_name(
                select_metrics(published, partition_no=F.col("msg_partition")),
                select_metrics(rejected, quarantined=one),
                select_metrics(warehouse.history.read(), history_rows=one),
                select_metrics(
                    warehouse.latest.read(), latest_collected_at=F.col("collected_at")
                ),
                select_metrics(changes, status_changes=one, last_change_offset=offset),
                select_metrics(
                    anomalies, unusual_readings=one, last_unusual_offset=offset
                ),
            )
            .groupBy("station_code")
            .agg(
                agg_max("partition_no"),
                total("quarantined"),
                total("history_rows"),
                agg_max("latest_collected_at"),
                total("status_changes"),
                agg_max("last_change_offset"),
                total("unusual_readings"),
                agg_max("last_unusual_offset"),
            )
        )
