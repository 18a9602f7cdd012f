"""Deduplication by key and anti-joins against large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions import ColumnOrName, reusable
from docklens.operators.sizing import spread
from docklens.schemas import STATION_FIELDS

# Broadcast threshold in rows. For a few short columns this is tens of megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast narrow ``rows`` if their upper bound ``max_rows`` allows; else let them shuffle."""
    return F.broadcast(rows) if max_rows <= BROADCAST_ROWS else rows


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order``.

    Map-side partial aggregation limits the shuffle to one row per key per task.
    """
    value_cols = [name for name in rows.columns if name not in key]
    deduped_df = rows.groupBy(*key).agg(
        F.min_by(F.struct(*value_cols), order).alias("winner")
    )
    return deduped_df.select(*key, "winner.*").select(*rows.columns)


@reusable
def newest(name: str) -> Column:
    """Aggregate a column to its value in the station's latest snapshot, even if that is null."""
    return F.max_by(name, "collected_at").alias(name)


def get_latest_snapshots(snapshots: DataFrame, *extra: str) -> DataFrame:
    """Return the station fields and ``extra`` columns of each station's latest snapshot.

    Snapshot keys must be unique. Spark uses sort aggregation for strings but hash aggregation for
    numbers, so grouping by code and name first leaves only a few rows to sort.
    """
    code_col, name_col, *numeric_cols = [*STATION_FIELDS, *extra]
    latest_by_name_df = snapshots.groupBy(code_col, name_col).agg(
        *map(newest, numeric_cols)
    )
    return latest_by_name_df.groupBy(code_col).agg(
        *map(newest, [name_col, *numeric_cols])
    )


def anti_join_existing(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which must have unique keys.

    ``max_rows`` is an upper bound on the batch size. A small batch is broadcast, so the existing
    keys are scanned but never shuffled, and the match count is bounded by the batch size. A large
    batch is shuffled, with a partition count that scales with its size.
    """
    keys_df = existing_df.select(*key)
    if max_rows <= BROADCAST_ROWS:
        keys_df = F.broadcast(
            keys_df.join(F.broadcast(rows.select(*key)), list(key), "left_semi")
        )
    else:
        rows = spread(rows, max_rows, *key)
        keys_df = spread(keys_df, max_rows, *key)
    return rows.join(keys_df, list(key), "left_anti")
