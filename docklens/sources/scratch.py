"""Temporary files, kept on the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docklens.session import WRITE_SETTINGS, scoped_settings
from docklens.sources.files import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, tempfile.gettempdir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child(f"docklens-{purpose}-{uuid4().hex}")
    folder.remove_on_exit()
    return folder


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[OwnFolder]:
    """Yield a scratch directory for intermediate tables, and delete it when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame, scratch_dir: OwnFolder | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, avoids recomputing a shared input, and gives the planner accurate
    size statistics. The table lives as long as ``scratch_dir``, or by default the application.
    """
    spark = df.sparkSession
    path = (
        (scratch_dir or create_scratch_folder(spark, "step")) / f"rows-{uuid4().hex}"
    ).path
    with scoped_settings(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, scratch_dir: OwnFolder | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregates over all rows, observed during the write."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        materialize(df.observe(observation, *metric_cols), scratch_dir),
        observation.get,
    )
