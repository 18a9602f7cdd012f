"""Parquet tables with a declared schema and writes that are safe to retry after a failure.

Each table supports one writer at a time. A table that has never been written reads as empty.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from docklens.functions.clock import as_utc, is_at_or_after, utc_date
from docklens.operators import keyed
from docklens.operators.extent import Extent, measure_extent, date_range_predicate
from docklens.operators.frames import create_literal_df
from docklens.operators.sizing import split_scans, spread
from docklens.session import WRITE_SETTINGS, cached, scoped_settings
from docklens.sources.files import Folder, OwnFolder

COMMIT_MARKER_FILE = "_complete"

_SCHEMA_FILE = "_schema"
_STAGING_PREFIX = ".incoming-"
_VERSION_PATTERN = re.compile(r"v\d{9}")

_ROWS_PER_WRITER = 50_000
_WRITER_COUNT = 16


class VersionedFolder:
    """Numbered version directories, of which readers see the latest committed one."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: list[OwnFolder] = []

    def _names(self) -> list[str]:
        return [
            name for name in self.folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def current(self) -> Folder | None:
        versions = (self.folder / name for name in reversed(self._names()))
        return next(
            (folder for folder in versions if (folder / COMMIT_MARKER_FILE).exists()),
            None,
        )

    def number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        current = self.current()
        return int(current.path.rpartition("/v")[2]) if current else 0

    def publish(self, write: Callable[[Folder], object]) -> None:
        """Call ``write`` to populate the next version, then commit it to make it visible.

        The previous version is retained for in-flight readers. Older versions are deleted if this
        run wrote them; those from earlier runs are left to the storage retention policy.
        """
        next_number = max((int(name[1:]) for name in self._names()), default=0) + 1
        version = self.folder.new_child(f"v{next_number:09d}")
        write(version)
        version.write_note(COMMIT_MARKER_FILE)
        self._written.append(version)
        if len(self._written) > 2:
            self._written.pop(0).remove()

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, which new readers never open."""
        current = self.current()
        paths = [(self.folder / name).path for name in self._names()]
        return [path for path in paths if current and path < current.path]


class Table:
    """Base class for a table defined by a directory and a schema."""

    def __init__(self, folder: Folder, schema: StructType):
        self.spark: SparkSession = folder.spark
        self.folder = folder
        self.schema = schema

    def create(self) -> None:
        """Create the table if it does not exist. Raises ValueError on a schema mismatch."""
        declared = self.folder.read_note(_SCHEMA_FILE)
        expected = self.schema.simpleString()
        if not declared:
            self.folder.write_note(_SCHEMA_FILE, expected)
        elif declared != expected:
            raise ValueError(f"{self.folder.path} holds {declared}, not {expected}")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet().limit(0)


class OverwriteTable(Table):
    """A table that is always overwritten in full. A failed write leaves the old data intact."""

    def __init__(self, folder: Folder, schema: StructType):
        super().__init__(folder, schema)
        self.versions = VersionedFolder(folder)

    def read(self) -> DataFrame:
        current = self.versions.current()
        if current is None:
            return self._no_rows(self.schema)
        return self.spark.read.schema(self.schema).parquet(current.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may itself be derived from this table."""
        writer = self._conform(df).write.mode("append")
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            self.versions.publish(lambda version: writer.parquet(version.path))


class DatedTable(Table):
    """A table partitioned by the UTC date of its ``time`` column, with files sorted by ``key``."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        *,
        time: str,
        partition: str,
        key: Sequence[str],
    ):
        super().__init__(folder, schema)
        self.time = time
        self.partition = partition
        self.key = list(key)
        self._dated_schema = StructType([*schema, StructField(partition, DateType())])

    def at(self, folder: Folder) -> "DatedTable":
        """Return a table with the same schema, partitioning and key in another directory."""
        return DatedTable(
            folder, self.schema, time=self.time, partition=self.partition, key=self.key
        )

    def _data(self) -> Folder:
        return self.folder

    def _partitions(self, data_dir: Folder) -> dict[date, Folder]:
        """Complete any interrupted swap, then list partitions. Runs before every read and write."""
        prefix = f"{self.partition}="
        names = set(data_dir.names())
        for name in [name for name in names if name.startswith(_STAGING_PREFIX)]:
            if (partition_name := name.replace(_STAGING_PREFIX, prefix)) not in names:
                (data_dir / name).move_to(data_dir / partition_name)
                names.add(partition_name)
        return {
            date.fromisoformat(name.removeprefix(prefix)): data_dir / name
            for name in sorted(names)
            if name.startswith(prefix)
        }

    def partitions(self) -> dict[date, Folder]:
        """Return the partition directory for each stored date, oldest first."""
        return self._partitions(self._data())

    def dates(self) -> list[date]:
        return list(self.partitions())

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates."""
        return self.read_partitions(dates)

    def read_since(self, start: datetime) -> DataFrame:
        dates = [day for day in self.dates() if day >= as_utc(start).date()]
        return self.read(dates).filter(is_at_or_after(self.time, start))

    def read_partitions(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table's own partitions, without listing the files of unselected dates."""
        data_dir = self._data()
        partitions = self._partitions(data_dir)
        selected_dates = (
            partitions.keys() if dates is None else partitions.keys() & set(dates)
        )
        if not selected_dates:
            return self._no_rows(self._dated_schema)
        reader = self.spark.read.schema(self._dated_schema).option(
            "basePath", data_dir.path
        )
        return reader.parquet(*[partitions[day].path for day in sorted(selected_dates)])

    def unseen(self, df: DataFrame, extent: Extent) -> DataFrame:
        """Anti-join ``df`` with the table by key, reading only the dates within ``extent``."""
        return self._look_up(df, extent, self._unseen)

    def matched(self, df: DataFrame, extent: Extent) -> DataFrame:
        """Inner-join ``df`` with the table by key. ``df`` must be narrow and within ``extent``."""
        overlap = extent.on(self.dates())
        return self._look_up(
            df.filter(date_range_predicate(self.time, overlap.dates)),
            overlap,
            self._matched,
        )

    def _look_up(
        self,
        df: DataFrame,
        extent: Extent,
        join: Callable[[DataFrame, Extent], DataFrame],
    ) -> DataFrame:
        """Join the sparse and dense hours of a large batch separately.

        Otherwise a late-arriving row would force a shuffle of all stored keys since its timestamp.
        """
        sparse, dense = extent.split(keyed.BROADCAST_ROWS)
        if not (sparse.rows and dense.rows and extent.on(self.dates()).rows):
            return join(df, extent)
        is_dense = date_range_predicate(self.time, dense.dates) & dense.covers(
            self.time
        )
        return join(df.filter(~is_dense), sparse).unionByName(
            join(df.filter(is_dense), dense)
        )

    def _within(self, extent: Extent) -> DataFrame:
        return self.read(extent.dates).filter(extent.covers(self.time))

    def _unseen(self, df: DataFrame, extent: Extent) -> DataFrame:
        if extent.spans.keys().isdisjoint(self.dates()):
            return df
        return keyed.anti_join_existing(df, self._within(extent), self.key, extent.rows)

    def _matched(self, df: DataFrame, extent: Extent) -> DataFrame:
        stored_df = self._within(extent)
        row_count = extent.rows
        if row_count <= keyed.BROADCAST_ROWS:
            return stored_df.join(F.broadcast(df), self.key)
        return spread(stored_df, row_count, *self.key).join(
            spread(df, row_count, *self.key), self.key
        )

    def append(self, df: DataFrame, extent: Extent | None = None) -> int:
        """Append ``df`` without checking for existing keys, and return the row count written."""
        observation = Observation()
        output_df = self._lay_out(df, extent).observe(
            observation, F.count("*").alias("rows")
        )
        self._write(output_df, self._data(), "append")
        return observation.get["rows"]

    def append_as_is(self, df: DataFrame, max_rows: int | None = None) -> None:
        """Append ``df`` without repartitioning by date, so each task writes one file per date.

        Each task sorts its entire input, so larger inputs are split across more tasks. The rows
        are counted unless the caller provides an upper bound in ``max_rows``.
        """
        with split_scans(df.sparkSession, df.count() if max_rows is None else max_rows):
            self._write(self._dated(df), self._data(), "append")

    def append_new(self, df: DataFrame, extent: Extent | None = None) -> int:
        """Append the rows whose key is not in the table, and return the row count written.

        ``df`` must be unique by key. Pass ``extent`` if it is already known and ``df`` is cheap to
        recompute; otherwise ``df`` is cached and its extent is computed here.
        """
        if extent is not None:
            return self.append(self.unseen(df, extent), extent) if extent.rows else 0
        if not self.dates():
            return self.append(df)
        with cached(df):
            return self.append_new(df, measure_extent(df, self.time))

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others unchanged."""
        self._write(self._lay_out(df), self._data(), "overwrite")

    def append_in_files(self, df: DataFrame, file_counts: Mapping[date, int]) -> None:
        """Append ``df`` using at most the given number of files per date, with one task per file.

        Partition IDs are assigned explicitly, as hash partitioning would give some tasks several
        files.
        """
        offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0), strict=False)
        )
        layout_df = create_literal_df(
            df.sparkSession,
            [(str(day), offsets[day], count) for day, count in file_counts.items()],
            f"{self.partition} date, _first int, _files int",
        )
        partition_id = F.coalesce(
            F.col("_first") + F.pmod(F.xxhash64(*self.key), "_files"), F.lit(0)
        )
        repartitioned_df = (
            self._dated(df)
            .join(
                keyed.broadcast_if_small(layout_df, len(file_counts)),
                self.partition,
                "left",
            )
            .repartitionById(sum(file_counts.values()), partition_id.cast("int"))
        )
        self._write(
            repartitioned_df.select(*self._dated_schema.names), self._data(), "append"
        )

    def swap_in(self, day: date, replacement: Folder, retired: Folder) -> None:
        """Swap a date partition for ``replacement``, which must contain the same rows.

        The old files are kept in ``retired``. The replacement is first staged under a hidden name,
        so any reader or writer that finds the partition missing can complete the swap.
        """
        data_dir = self._data()
        staged = data_dir / f"{_STAGING_PREFIX}{day}"
        target = data_dir / f"{self.partition}={day}"
        if staged.exists():
            staged.move_to(retired / f"unused-{day}")
        replacement.move_to(staged)
        target.move_to(retired / f"replaced-{day}")
        if staged.exists():
            staged.move_to(target)

    @property
    def compactions(self) -> Folder:
        """The directory where compactions stage new files and keep the files they replaced."""
        return Folder(self.spark, f"{self.folder.path}.compactions")

    def _dated(self, df: DataFrame) -> DataFrame:
        return self._conform(df).withColumn(self.partition, utc_date(self.time))

    def _file_no(self, file_counts: Mapping[date, int]) -> Column:
        """Hash each row's key to a file index within its date. Unlisted dates get one file."""
        date_col = F.col(self.partition)
        cases = [
            F.when(date_col == str(day), count)
            for day, count in file_counts.items()
            if count > 1
        ]
        return F.pmod(F.xxhash64(*self.key), F.coalesce(*cases, F.lit(1)))

    def _lay_out(self, df: DataFrame, extent: Extent | None = None) -> DataFrame:
        """Rebalance so that small date partitions get one file and large ones get several writers.

        Rebalancing splits any partition too large for one task. Dates known to be large are salted
        to split at a lower threshold, so that a single writer does not bottleneck the batch.
        """
        counts = extent.counts if extent else {}
        writer_counts = {
            day: min(count // _ROWS_PER_WRITER, _WRITER_COUNT)
            for day, count in counts.items()
        }
        salted_df = self._dated(df).withColumn("_file", self._file_no(writer_counts))
        return salted_df.hint("rebalance", self.partition, "_file").drop("_file")

    def _write(self, df: DataFrame, target: Folder, mode: str) -> None:
        self._partitions(target)
        sorted_df = df.sortWithinPartitions(self.partition, *self.key)
        writer = sorted_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            writer.partitionBy(self.partition).parquet(target.path)


class DerivedTable(DatedTable):
    """A date-partitioned table that can be fully rebuilt while readers use the previous version."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        *,
        time: str,
        partition: str,
        key: Sequence[str],
    ):
        super().__init__(folder, schema, time=time, partition=partition, key=key)
        self.versions = VersionedFolder(folder)

    def _data(self) -> Folder:
        return self.versions.current() or self.folder

    def replace(self, df: DataFrame) -> None:
        self.versions.publish(
            lambda version: self._write(self._lay_out(df), version, "append")
        )

    def replace_dates(self, df: DataFrame) -> None:
        if self.versions.current() is None:
            self.replace(df)
        else:
            super().replace_dates(df)

    def superseded(self) -> list[str]:
        """Return the paths of old versions and of partitions written before the first version."""
        unversioned = (
            self._partitions(self.folder).values() if self.versions.current() else []
        )
        return [*[folder.path for folder in unversioned], *self.versions.superseded()]
