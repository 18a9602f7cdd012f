"""Warehouse tables: snapshot history, the tables derived from it, and rejected input."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from docklens import schemas
from docklens.functions.station import CLOSED
from docklens.sources.files import Folder
from docklens.sources.freshness import FreshnessTracker
from docklens.sources.history import History
from docklens.sources.scratch import create_scratch_folder
from docklens.sources.tables import (
    COMMIT_MARKER_FILE,
    DatedTable,
    DerivedTable,
    OverwriteTable,
)

# Match string literals and comments first so that table names inside them are not rewritten.
_TABLE_NAME_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
    r"|`?\b(?P<schema>raw|mart)(?:_|`?\.`?)(?P<table>\w+)`?",
    re.IGNORECASE | re.DOTALL,
)


class Warehouse:
    """The tables under one root location. Constructing this object performs no I/O.

    ``closed_label`` is the status stored for a station that allows neither rentals nor returns.
    """

    def __init__(self, spark: SparkSession, location: str, closed_label: str = CLOSED):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.closed_label = closed_label
        raw = self.folder / "raw"
        mart = self.folder / "mart"
        self.history = History(raw / "station_snapshots", closed_label)
        self.latest = OverwriteTable(mart / "station_latest", schemas.LATEST_SCHEMA)
        self.hourly, self.hourly_totals = (
            DerivedTable(
                mart / "hourly_station_stats",
                table_schema,
                time="hour_bucket",
                partition="collected_date",
                key=["station_code", "station_name", "hour_bucket"],
            )
            for table_schema in (
                schemas.HOURLY_STATS_SCHEMA,
                schemas.HOURLY_TOTALS_SCHEMA,
            )
        )
        self.daily = DerivedTable(
            mart / "daily_station_stats",
            schemas.DAILY_STATS_SCHEMA,
            time="day_bucket",
            partition="collected_date",
            key=["station_code", "station_name", "day_bucket"],
        )
        self.ranking = DatedTable(
            mart / "station_ranking",
            schemas.RANKING_SCHEMA,
            time="computed_at",
            partition="computed_date",
            key=["computed_at", "station_code"],
        )
        self.quarantine = DerivedTable(
            raw / "rejected_messages",
            schemas.QUARANTINE_SCHEMA,
            time="received_at",
            partition="received_date",
            key=schemas.MESSAGE_POSITION_FIELDS,
        )
        self.rejected_readings = DatedTable(
            raw / "rejected_readings",
            schemas.REJECTED_READINGS_SCHEMA,
            time="received_at",
            partition="received_date",
            key=["arrival_no"],
        )
        self.freshness = FreshnessTracker(self.folder, self.history)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    @property
    def tables(self) -> dict[str, DatedTable | OverwriteTable]:
        """The five tables that analysts query, keyed by qualified name."""
        return {
            "raw.station_snapshots": self.history,
            "mart.station_latest": self.latest,
            "mart.hourly_station_stats": self.hourly,
            "mart.daily_station_stats": self.daily,
            "mart.station_ranking": self.ranking,
        }

    def create(self) -> None:
        """Create any missing tables, leaving existing data unchanged."""
        for table in self.tables.values():
            table.create()

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the tables' current contents as temp views: ``mart.x`` becomes ``mart_x``."""
        for name in self.tables if names is None else names:
            self.tables[name].read().createOrReplaceTempView(name.replace(".", "_"))

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run SQL against the current tables, binding ``:name`` markers from ``parameters``.

        Tables can be referenced as ``mart.x`` or ``mart_x``. Only referenced tables are
        registered, so only their files are listed.
        """
        referenced_tables = set()

        def to_view_name(match: re.Match) -> str:
            name = f"{match['schema']}.{match['table']}".lower()
            if name not in self.tables:
                return match[0]
            referenced_tables.add(name)
            return name.replace(".", "_")

        statement = _TABLE_NAME_PATTERN.sub(to_view_name, statement)
        self.register_views(referenced_tables)
        return self.spark.sql(statement, args=parameters)

    def superseded_folders(self) -> list[str]:
        """Return paths no new reader will open: old versions, compacted files and stale markers."""
        derived_tables = [self.hourly, self.daily, self.quarantine]
        compactions = [
            table.compactions / name
            for table in (self.history, self.ranking, self.quarantine)
            for name in table.compactions.names()
        ]
        return [
            *self.latest.versions.superseded(),
            *[path for table in derived_tables for path in table.superseded()],
            *[
                folder.path
                for folder in compactions
                if (folder / COMMIT_MARKER_FILE).exists()
            ],
            *self.freshness.superseded(),
        ]

    def progress_folder(self, consumer: str) -> str:
        """Return the checkpoint location for the named consumer."""
        return (self.folder / "progress" / consumer).path
