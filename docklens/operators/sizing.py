"""Partition sizing based on row counts.

Spark sizes partitions by compressed bytes and caps shuffle partitions at the session setting.
Snapshots compress so well that a single task could end up sorting gigabytes.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from docklens.session import scoped_settings

# Target number of rows for one task to sort or aggregate.
TASK_ROWS = 500_000


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed for ``size`` rows, with at least one per core."""
    return max(math.ceil(size / TASK_ROWS), spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition by ``key`` into enough partitions for ``size`` rows, unless they fit in one task.

    A downstream window, join or aggregation on the same key then needs no additional shuffle.
    """
    if size <= TASK_ROWS:
        return rows
    return rows.repartition(task_count(rows.sparkSession, size), *key)


def split_scans(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Temporarily set file scan parallelism for ``size`` rows. Row groups are never split."""
    scan_settings = {"spark.sql.files.minPartitionNum": str(task_count(spark, size))}
    return scoped_settings(spark, scan_settings if size > TASK_ROWS else {})
