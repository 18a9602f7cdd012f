"""Stream Parquet-backed logs in log order, in batches of bounded size.

Spark's file source discovers new files and tracks those it has processed, but it orders them by
modification time and never splits a file across batches. So only the log positions are streamed.
These are split into ranges, and each range is read directly from the source files using Parquet
predicate pushdown.
"""

import json
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import eq
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from docklens.operators.frames import union_by_name
from docklens.schemas import TIMESTAMP
from docklens.sources.files import Folder, OwnFolder
from docklens.sources.scratch import materialize

_RANGES_CHECKPOINT_FILE = "_ranges.json"
# The error in a batch boundary is at most 1 / _BOUNDARY_PRECISION of the rows in a batch.
_BOUNDARY_PRECISION = 1000
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# PySpark starts its callback server on the first ``foreachBatch`` call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


@dataclass(frozen=True)
class Batching:
    """Batch limits: at most ``rows`` rows and roughly ``stored_bytes`` of Parquet data.

    No rows are dropped. Rows with the same position stay in one batch, so the ``rows`` limit is
    only guaranteed if ties account for at most half of it. Pending data is split into a minimum
    of ``at_least`` batches, provided it has enough distinct positions.
    """

    rows: int = 10_000_000
    stored_bytes: int = 256 << 20
    at_least: int = 1

    def __post_init__(self):
        if min(self.rows, self.stored_bytes, self.at_least) < 1:
            raise ValueError("Batch limits must be positive")


@dataclass(frozen=True)
class OrderedLog:
    """A Parquet log ordered by an integer or timestamp column. Ties stay in the same batch."""

    path: str
    schema: StructType
    order: str
    options: Mapping[str, bool] = field(default_factory=dict)
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def stream(self, spark: SparkSession, **options) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**self.options, **options)
        return reader.parquet(self.path)

    def position(self) -> Column:
        position = F.unix_micros(self.order) if self._is_timed else F.col(self.order)
        return F.coalesce(position, F.lit(_LOWEST))

    def read(
        self, spark: SparkSession, files: list[str], start: int, end: int
    ) -> DataFrame:
        """Read the rows in ``files`` with positions from ``start`` to ``end``, inclusive."""
        low, high = (
            F.timestamp_micros(F.lit(n)) if self._is_timed else n for n in (start, end)
        )
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
        df = spark.read.schema(self.schema).options(**self.options).parquet(*paths)
        if start > _LOWEST:
            df = df.filter(F.col(self.order) >= low)
        if end < _HIGHEST:
            df = df.filter((F.col(self.order) <= high) | F.isnull(self.order))
        return self.prepared(df)

    def prepared(self, df: DataFrame) -> DataFrame:
        return reduce(DataFrame.transform, self.steps, df)

    @property
    def _is_timed(self) -> bool:
        return self.schema[self.order].dataType == TIMESTAMP


class _SingleFlightCache:
    """Thread-safe cache in which the first caller for a key computes the value while others block.

    Failures are not cached, so the next caller retries the computation.
    """

    def __init__(self, key_equals: Callable[[Any, Any], bool] = eq):
        self._is_same = key_equals
        self._entries: list[tuple[Any, Lock, list]] = []
        self._listing = Lock()

    def get(self, key: Any, compute: Callable[[], Any]) -> Any:
        with self._listing:
            entry = next(
                (item for item in self._entries if self._is_same(item[0], key)), None
            )
            if entry is None:
                self._entries.append(entry := (key, Lock(), []))
        _, compute_lock, result = entry
        with compute_lock:
            if not result:
                result.append(compute())
        return result[0]


@dataclass(frozen=True)
class LogStream:
    """A stream over one or more logs. Each batch reads the next position range of every log."""

    spark: SparkSession
    logs: tuple[OrderedLog, ...]
    batching: Batching = Batching()
    shared_ranges: _SingleFlightCache | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "LogStream":
        logs = tuple(replace(log, steps=(*log.steps, func)) for log in self.logs)
        return replace(self, logs=logs)

    def unordered(self) -> DataFrame:
        """Return a plain stream of whole files, for consumers that do not depend on ordering."""
        limit = {"maxBytesPerTrigger": self.batching.stored_bytes}
        return union_by_name(
            *[log.prepared(log.stream(self.spark, **limit)) for log in self.logs]
        )

    def writer(
        self, handler: Callable[[DataFrame], None], checkpoint: str
    ) -> DataStreamWriter:
        """Build a writer that calls ``handler`` per batch, resuming from any unfinished batch."""
        position_streams = [
            log.stream(self.spark).select(
                F.lit(log_index).alias("log"),
                "_metadata.file_path",
                "_metadata.file_size",
                log.position().alias("position"),
            )
            for log_index, log in enumerate(self.logs)
        ]
        checkpoint_dir = Folder(self.spark, checkpoint)
        return union_by_name(*position_streams).writeStream.foreachBatch(
            lambda positions, batch_id: self._deliver(
                positions, batch_id, handler, checkpoint_dir
            )
        )

    def _deliver(
        self,
        positions: DataFrame,
        batch_id: int,
        handler: Callable,
        checkpoint_dir: Folder,
    ) -> None:
        files = (
            positions.groupBy("log", "file_path", "file_size")
            .agg(F.count("*"), F.min("position"), F.max("position"))
            .toDF("log", "path", "size", "rows", "first", "last")
            .collect()
        )
        cache = self.shared_ranges or _SingleFlightCache()
        compute_ranges = partial(self._ranges, positions, files)
        ranges = _read_pending_ranges(checkpoint_dir, batch_id) or cache.get(
            set(files), compute_ranges
        )
        for i, log_ranges in enumerate(ranges):
            if i:
                checkpoint_dir.write_note(
                    _RANGES_CHECKPOINT_FILE, json.dumps({batch_id: ranges[i:]})
                )
            paths_by_log = [[] for _ in self.logs]
            for file in files:
                start, end = log_ranges[file.log]
                if max(start, file.first) <= min(end, file.last):
                    paths_by_log[file.log].append(file.path)
            if any(paths_by_log):
                scans = zip(self.logs, paths_by_log, log_ranges, strict=True)
                handler(
                    union_by_name(
                        *[
                            log.read(self.spark, paths, *bounds)
                            for log, paths, bounds in scans
                        ]
                    )
                )

    def _ranges(
        self, positions: DataFrame, files: list[Row]
    ) -> list[list[tuple[int, int]]]:
        """Compute the inclusive (start, end) position range of each log for every batch."""
        num_batches = max(
            self.batching.at_least,
            self._batches_for(sum(file.rows for file in files), positions),
            math.ceil(sum(file.size for file in files) / self.batching.stored_bytes),
        )
        split_points = dict.fromkeys(range(len(self.logs)), [0] * (num_batches - 1))
        if num_batches > 1:
            # Subtract an epsilon so that rounding never adds a row to a full batch.
            fractions = [i / num_batches - 1e-12 for i in range(1, num_batches)]
            quantiles = F.percentile_approx(
                "position", fractions, _BOUNDARY_PRECISION * num_batches
            )
            split_points |= dict(positions.groupBy("log").agg(quantiles).collect())
        log_bounds = [
            [_LOWEST - 1, *points, _HIGHEST] for points in split_points.values()
        ]
        return [
            [(bounds[i] + 1, bounds[i + 1]) for bounds in log_bounds]
            for i in range(num_batches)
        ]

    def _batches_for(self, row_count: int, positions: DataFrame) -> int:
        """Return the batch count needed for the row limit, allowing for ties and quantile error."""
        limit = self.batching.rows
        if row_count <= limit:
            return 1
        ties = (
            positions.groupBy("log", "position")
            .count()
            .groupBy("log")
            .max("count")
            .collect()
        )
        headroom = (
            sum(max_count for _, max_count in ties)
            - 1
            + 2 * limit // _BOUNDARY_PRECISION
        )
        return math.ceil(row_count / (limit - min(headroom, limit // 2)))


# A streaming DataFrame, such as a Kafka source, handles its own batch sizing and ordering.
Stream = DataFrame | LogStream


def build_batch_writer(
    stream: Stream, handler: Callable[[DataFrame], None], checkpoint: str
) -> DataStreamWriter:
    with _CALLBACK_SETUP_LOCK:
        if isinstance(stream, LogStream):
            return stream.writer(handler, checkpoint)
        return stream.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))


def transform_once(
    stream: Stream, func: Callable[[DataFrame], DataFrame], scratch_dir: OwnFolder
) -> Stream:
    """Apply an expensive row-wise transformation to a stream shared by several consumers.

    Consumers with the same pending log files share batches, each transformed once and materialized
    in ``scratch_dir``. A consumer at a different position gets its own batches.
    """
    if not isinstance(stream, LogStream):
        return stream.transform(func)
    batch_cache = _SingleFlightCache(lambda left, right: left.sameSemantics(right))
    return replace(stream, shared_ranges=_SingleFlightCache()).transform(
        lambda batch_df: batch_cache.get(
            batch_df, lambda: materialize(func(batch_df), scratch_dir)
        )
    )


def to_stream_path(path: str) -> str:
    """Convert a file or directory path to a glob, as file streams need a directory or a glob."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def union_streams(ordered: Stream, other: Stream) -> Stream:
    """Union two streams, filling missing columns with null and preserving the first one's order."""
    if isinstance(ordered, LogStream):
        return replace(ordered, logs=ordered.logs + other.logs)
    return union_by_name(
        ordered, other.unordered() if isinstance(other, LogStream) else other
    )


def _read_pending_ranges(checkpoint_dir: Folder, batch_id: int) -> list | None:
    """Read a failed run's pending ranges. Without a valid checkpoint, all ranges are replayed."""
    try:
        return json.loads(checkpoint_dir.read_note(_RANGES_CHECKPOINT_FILE) or "").get(
            str(batch_id)
        )
    except json.JSONDecodeError:
        return None
