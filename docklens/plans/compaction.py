"""Compaction of the small files that five-minute appends create in date-partitioned tables.

Compacted files are written once to a staging directory next to the table, then swapped in one
partition at a time. An interrupted swap is completed by the next job that opens the table, so no
job misses rows. Replaced files stay next to the table, subject to the storage retention policy.
"""

import math
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.operators.frames import create_literal_df
from docklens.sources.tables import COMMIT_MARKER_FILE, DatedTable

TARGET_FILE_BYTES = 256 * 1024 * 1024
# One task sorts each file, and rows take about 20 times more space in memory than in Parquet.
TARGET_FILE_ROWS = 2_000_000


def count_files_by_date(table: DatedTable) -> dict[date, int]:
    return {day: len(folder.data_files()) for day, folder in table.partitions().items()}


def compact(
    table: DatedTable,
    dates: Iterable[date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    file_rows: int = TARGET_FILE_ROWS,
) -> list[date]:
    """Compact partitions with more files than their size requires, optionally only for ``dates``.

    Output files target ``file_bytes`` or ``file_rows``, whichever is reached first. The data is
    unchanged. Like any writer, this requires exclusive table access. Returns the compacted dates.
    """
    target_counts = _target_file_counts(table, dates, file_bytes, file_rows)
    if target_counts:
        staging_dir = table.compactions.new_child(uuid4().hex)
        staging_table = table.at(staging_dir)
        staging_table.append_in_files(
            table.read_partitions(target_counts), target_counts
        )
        for day, folder in staging_table.partitions().items():
            table.swap_in(day, folder, retired=staging_dir)
        staging_dir.write_note(COMMIT_MARKER_FILE)
    return list(target_counts)


def compact_and_describe(
    table: DatedTable, dates: Iterable[date] | None = None
) -> DataFrame:
    """Compact a history table and return per-date statistics with file counts before and after."""
    counts_before = count_files_by_date(table)
    compact(table, dates)
    file_counts_df = create_literal_df(
        table.spark,
        [
            (str(day), counts_before.get(day, 0), count)
            for day, count in count_files_by_date(table).items()
        ],
        f"{table.partition} date, files_before int, files_after int",
    )
    stats_df = (
        table.read()
        .groupBy(table.partition)
        .agg(
            F.count("*").alias("snapshots"),
            F.count_distinct("station_code").alias("stations"),
            F.sum("bikes_available").alias("total_bikes"),
            F.min("collected_at").alias("first_collected_at"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )
    return stats_df.join(file_counts_df, table.partition)


def _target_file_counts(
    table: DatedTable, dates: Iterable[date] | None, file_bytes: int, file_rows: int
) -> dict[date, int]:
    partitions = table.partitions()
    selected_dates = sorted(
        partitions.keys() if dates is None else partitions.keys() & set(dates)
    )
    files_by_date = {day: partitions[day].data_files() for day in selected_dates}
    candidates = {day: files for day, files in files_by_date.items() if len(files) > 1}
    row_counts = dict(
        table.read_partitions(candidates).groupBy(table.partition).count().collect()
    )
    target_counts = {}
    for day, files in candidates.items():
        total_bytes = sum(file.size for file in files)
        target_count = math.ceil(
            max(1, total_bytes / file_bytes, row_counts.get(day, 0) / file_rows)
        )
        if target_count < len(files):
            target_counts[day] = target_count
    return target_counts
