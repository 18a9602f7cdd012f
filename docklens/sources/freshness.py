"""Track data added to the history since its statistics were last refreshed.

Each load adds a marker to every date it wrote to. The marker identifies a small change table of
the affected stations and hours. A refresh records the markers that existed when it started. Loads
and refreshes write separate metadata files, so a consumer can keep loading during a refresh. If a
marker has no change table, or a metadata file is missing or truncated, entire dates are treated
as stale.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from docklens.functions.clock import hour_start
from docklens.operators.extent import measure_extent
from docklens.schemas import TIMESTAMP, STRING, schema
from docklens.session import WRITE_SETTINGS, scoped_settings
from docklens.sources.files import Folder, OwnFolder
from docklens.sources.tables import DatedTable
from docklens.sources.touched import Touched

_LOADED_METADATA_FILE = "_loaded.json"
_REFRESHED_METADATA_FILE = "_refreshed.json"
_STATION_HOURS_SCHEMA = schema(station_code=STRING, collected_at=TIMESTAMP)

MarkersByDate = dict[date, set[str]]


class FreshnessTracker:
    def __init__(self, folder: Folder, history: DatedTable):
        self.folder = folder
        self.history = history
        self._tables = folder / "touched"
        self._written: dict[str, OwnFolder] = {}

    def note_load(self, dates: Collection[date], df: DataFrame | None = None) -> None:
        """Record a load into ``dates``. Call after every write, even a retry that added no rows.

        If ``df`` is given, only its stations and hours are marked stale. The change table is
        skipped if none of the dates has ever been refreshed, as they need a full refresh anyway.
        """
        marker = uuid4().hex
        if df is not None and self._read(_REFRESHED_METADATA_FILE).keys() & dates:
            self._written[marker] = self._tables.new_child(marker)
            hours_df = df.select(
                "station_code", hour_start().alias("collected_at")
            ).distinct()
            with scoped_settings(df.sparkSession, WRITE_SETTINGS):
                hours_df.write.mode("append").parquet(self._written[marker].path)

        fallback_markers = {day: {f"whole-{marker}"} for day in self.history.dates()}
        markers = fallback_markers | self._pending(self._read(_LOADED_METADATA_FILE))
        self._write(
            _LOADED_METADATA_FILE,
            markers | {day: {*markers.get(day, ()), marker} for day in dates},
        )

    def stale_dates(self) -> list[date]:
        return list(self._stale(self._read(_LOADED_METADATA_FILE)))

    @contextmanager
    def refreshing(self) -> Iterator[Touched]:
        """Yield the stale dates and station hours, and mark them fresh if the block succeeds."""
        loaded = self._read(_LOADED_METADATA_FILE)
        yield self._touched(self._stale(loaded))
        self._write(_REFRESHED_METADATA_FILE, loaded)
        for marker in self._written.keys() & set().union(*loaded.values()):
            self._written.pop(marker).remove()

    def superseded(self) -> list[str]:
        """Return the paths of change tables that no stale date references."""
        names = self._tables.names()
        pending = set().union(*self._stale(self._read(_LOADED_METADATA_FILE)).values())
        return [(self._tables / name).path for name in names if name not in pending]

    def _pending(self, loaded: MarkersByDate) -> MarkersByDate:
        refreshed = self._read(_REFRESHED_METADATA_FILE)
        return {
            day: markers - refreshed.get(day, set()) for day, markers in loaded.items()
        }

    def _stale(self, loaded: MarkersByDate) -> MarkersByDate:
        known = loaded.keys() & self._read(_REFRESHED_METADATA_FILE).keys()
        pending = self._pending(loaded)
        stale = {
            day: pending[day] if day in known else {"unknown"}
            for day in self.history.dates()
        }
        return {day: markers for day, markers in stale.items() if markers}

    def _touched(self, stale: MarkersByDate) -> Touched:
        existing = set(self._tables.names())
        fully_stale = frozenset(
            day for day, markers in stale.items() if not markers <= existing
        )
        names = set().union(
            *[markers for day, markers in stale.items() if day not in fully_stale]
        )
        if not names:
            return Touched(whole=fully_stale)
        paths = [(self._tables / name).path for name in names]
        hours_df = self.folder.spark.read.schema(_STATION_HOURS_SCHEMA).parquet(*paths)
        return Touched(hours_df, measure_extent(hours_df, "collected_at"), fully_stale)

    def _read(self, filename: str) -> MarkersByDate:
        try:
            markers = json.loads(self.folder.read_note(filename) or "").get("marks", {})
        except json.JSONDecodeError:
            return {}
        return {
            date.fromisoformat(day): set(day_markers)
            for day, day_markers in markers.items()
        }

    def _write(self, filename: str, markers: MarkersByDate) -> None:
        serialized = {str(day): sorted(markers[day]) for day in sorted(markers)}
        self.folder.write_note(filename, json.dumps({"marks": serialized}))
