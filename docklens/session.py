"""SparkSession creation and helpers for scoped settings, caching and concurrent jobs."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark's default Parquet timestamp encoding has no statistics, which prevents data skipping.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These two settings let all streams and batches in a run share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set.

    Results do not depend on these settings; every job also runs in an externally created session.
    """
    builder = SparkSession.builder.appName("docklens").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": local_cores,
                # Opening and listing local files costs far less than Spark assumes.
                "spark.sql.files.openCostInBytes": "512k",
                "spark.sql.sources.parallelPartitionDiscovery.threshold": 1024,
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_settings[key])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to memory or disk until the block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    inherit_context = inheritable_thread_target(spark)
    with scoped_settings(spark, WRITE_SETTINGS), ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_context(job)) for job in jobs]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need numpy, pandas and pyarrow, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
