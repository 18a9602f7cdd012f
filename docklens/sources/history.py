"""The snapshot history table, which can extend an existing archive without copying it."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from docklens import schemas
from docklens.functions import station
from docklens.operators.extent import measure_extent, date_range_predicate
from docklens.sources.files import Folder
from docklens.sources.logs import Batching, OrderedLog, LogStream, to_stream_path
from docklens.sources.tables import DatedTable

_ARCHIVE_METADATA_FILE = "_archive.json"


@dataclass(frozen=True)
class Archive:
    """Immutable Parquet files of valid snapshots, unique by key."""

    path: str
    dates: frozenset[date]


class History(DatedTable):
    """Snapshots partitioned by collection date, including those in a registered archive."""

    def __init__(self, folder: Folder, closed_label: str = station.CLOSED):
        super().__init__(
            folder,
            schemas.HISTORY_SCHEMA,
            time="collected_at",
            partition="collected_date",
            key=schemas.SNAPSHOT_KEY,
        )
        self.closed_label = closed_label

    def archive(self) -> Archive | None:
        metadata_json = self.folder.read_note(_ARCHIVE_METADATA_FILE)
        if not metadata_json:
            return None
        metadata = json.loads(metadata_json)
        return Archive(
            metadata["path"], frozenset(map(date.fromisoformat, metadata["dates"]))
        )

    def adopt(self, path: str) -> None:
        """Register the archive at ``path`` as the read-only base of this table.

        Registering the same archive again is a no-op. Raises ValueError if the table already has
        other rows, because their keys could conflict.
        """
        current = self.archive()
        if current and current.path == path:
            return
        if self.dates():
            raise ValueError(
                f"{self.folder.path} has rows already; import {path} instead"
            )
        dates = measure_extent(self._archived_rows(path), self.time).dates
        metadata_json = json.dumps(
            {"path": path, "dates": [day.isoformat() for day in dates]}
        )
        self.folder.write_note(_ARCHIVE_METADATA_FILE, metadata_json)

    def dates(self) -> list[date]:
        archive = self.archive()
        return sorted({*super().dates(), *(archive.dates if archive else [])})

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        requested = set(self.dates() if dates is None else dates)
        appended_df = self.read_partitions(requested)
        archive = self.archive()
        if archive is None or archive.dates.isdisjoint(requested):
            return appended_df
        archive_df = self._archived_rows(archive.path)
        if not archive.dates <= requested:
            archive_df = archive_df.filter(
                date_range_predicate(self.time, archive.dates & requested)
            )
        derived_cols = station.derived_columns(self.closed_label)
        return appended_df.unionByName(
            self._dated(archive_df.withColumns(derived_cols))
        )

    def stored_rows(self, batch_config: Batching = Batching()) -> LogStream:
        """Stream the keys and load times of all snapshots. Compacted rows are emitted again."""
        self.folder.create()
        archive = self.archive()
        paths = [self.folder.path, *([to_stream_path(archive.path)] if archive else [])]
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        logs = tuple(
            OrderedLog(path, schemas.STORED_ROWS_SCHEMA, "inserted_at", options)
            for path in paths
        )
        return LogStream(self.spark, logs, batch_config)

    def _archived_rows(self, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.CAPTURED_HISTORY_SCHEMA).parquet(path)
