"""Fault injection that simulates executor loss within a single process."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Unregister all shuffle output during one in ``every`` jobs, forcing Spark to recompute it."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def inject_faults() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.02):
            if (
                target_job_ids := {
                    job_id
                    for job_id in status_tracker.getActiveJobsIds()
                    if job_id % every == 0
                }
                - affected_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids |= target_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "No job was disturbed"
