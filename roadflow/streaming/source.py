"""The delivered-line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import LINES


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Delivered lines as a stream of files, with the declared schema, oldest files first.

    Each trigger takes at most ``max_files_per_trigger`` new files, so a
    backlog is worked off in buffered micro-batches.
    """
    return (
        spark.readStream.schema(LINES)
        .format(fmt)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .load(path)
    )


def run_to_end(writer, trigger_available_now: bool = True):
    """Start a stream writer and block until it has taken everything available, then stop it."""
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
