"""Run streaming queries with an available-now or processing-time trigger."""

from datetime import timedelta

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def await_termination(query: StreamingQuery) -> None:
    """Block until a query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume from ``checkpoint_path``, process all available data in bounded batches, then stop."""
    await_termination(
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def follow(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: timedelta
) -> StreamingQuery:
    """Resume from ``checkpoint_path`` and run until the returned query is stopped."""
    processing_time = f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=processing_time)
        .start()
    )
