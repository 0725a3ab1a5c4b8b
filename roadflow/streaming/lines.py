"""Streaming typing, deduplication and camera tracking over delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.time import parse_event_time, seconds_between
from roadflow.schemas import LINE_META
from roadflow.session import ensure_checkpoint_dir
from roadflow.sinks.tables import read_if_exists, upsert_partitions
from roadflow.sources.lines import parse_lines


SEQ_RANGE = 10_000_000  # sequence numbers in one partition of first deliveries


def _batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition; a replay overwrites it with the same rows."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def typed_landing(typed_path: str, quarantine_path: str):
    """``foreachBatch`` function: parsed rows to the typed table, non-object lines to quarantine.

    Each batch lands in a partition named by its batch id, so a batch
    replayed after a restart replaces its own earlier output: every line
    appears once in exactly one of the two tables.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed, bad = parse_lines(batch)
        _batch_partition(typed, typed_path, batch_id)
        _batch_partition(bad.select("source_file", "line_no", "text"), quarantine_path, batch_id)

    return apply


def stream_typed(lines: DataFrame, checkpoint: str, typed_path: str, quarantine_path: str):
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        typed_landing(typed_path, quarantine_path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


# ------------------------------------------------------------ deduplication


def first_deliveries(out_path: str, bucket_width: int = SEQ_RANGE):
    """``foreachBatch`` function appending the first delivery of each record sequence number.

    Within a batch the earliest copy wins (landed_at, then source_file,
    then line_no); copies of numbers already kept are dropped by an
    anti-join against the output.  The output is partitioned by ranges of
    the sequence number, which rises with arrival, so the anti-join reads
    only the few ranges a batch touches rather than the whole history.
    A replayed batch finds its rows already kept and appends nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("record_seq").agg(
            F.min(F.struct("landed_at", "source_file", "line_no", "line")).alias("_f")
        ).select(
            "record_seq",
            F.col("_f.source_file").alias("source_file"),
            F.col("_f.line_no").alias("line_no"),
            F.col("_f.landed_at").alias("landed_at"),
            F.col("_f.line").alias("line"),
            F.floor(F.col("record_seq") / F.lit(bucket_width)).cast("long").alias("seq_range"),
        ).checkpoint(eager=True)
        ranges = [r[0] for r in first.select("seq_range").distinct().collect()]
        written, fresh = read_if_exists(spark, out_path), first
        if written is not None:
            kept = written.where(F.col("seq_range").isin(ranges)).select("record_seq")
            fresh = first.join(kept, on="record_seq", how="left_anti")
        fresh.write.mode("append").partitionBy("seq_range").parquet(out_path)

    return apply


def stream_dedupe(lines: DataFrame, checkpoint: str, out_path: str):
    ensure_checkpoint_dir(lines.sparkSession)
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(first_deliveries(out_path))


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LINE_META, "line")


# ------------------------------------------------------------ redeliveries


def redelivery_delays(out_path: str, first_path: str):
    """``foreachBatch`` function appending a row for every delivery of a record after its first.

    First deliveries are kept without their text in ranges of the sequence
    number (see ``first_deliveries``), of which a batch reads those it touches,
    so a record is recognised however late it comes again.  Each batch writes
    its own partition, which a replay replaces.
    """
    keep_first = first_deliveries(first_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        slim = batch.withColumn("line", F.lit(None).cast("string"))
        keep_first(slim, batch_id)
        spans = F.floor(F.col("record_seq") / F.lit(SEQ_RANGE)).cast("long")
        ranges = [r[0] for r in slim.select(spans).distinct().collect()]
        first = batch.sparkSession.read.parquet(first_path).where(F.col("seq_range").isin(ranges)).select(
            "record_seq", F.struct("source_file", "line_no").alias("_first"), F.col("landed_at").alias("first_landed_at"))
        again = slim.join(first, "record_seq").where(F.struct("source_file", "line_no") != F.col("_first"))
        _batch_partition(again.select(
            "source_file", "line_no", "record_seq", "landed_at", "first_landed_at",
            seconds_between("landed_at", "first_landed_at").alias("delay_seconds")), out_path, batch_id)

    return apply


def stream_redeliveries(lines: DataFrame, checkpoint: str, out_path: str, first_path: str):
    ensure_checkpoint_dir(lines.sparkSession)
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(redelivery_delays(out_path, first_path))


# ------------------------------------------------------------ camera tracking


def camera_state(out_path: str, buckets: int = 16):
    """``foreachBatch`` function upserting per-camera totals (a few camera buckets per batch)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.withColumn("_bucket", F.pmod(F.hash("camera_id"), F.lit(buckets)))
        upsert_partitions(touched, out_path, ["camera_id"], "_bucket")

    return apply


def stream_last_seen(lines: DataFrame, checkpoint: str, out_path: str):
    """Writer tracking, per camera, lines sent, last arrival and last valid event time."""
    typed, _ = parse_lines(lines)
    per_camera = (
        typed.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(parse_event_time("timestamp")).alias("last_event_time"),
        )
    )
    return (
        per_camera.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(camera_state(out_path))
    )


def read_last_seen(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("camera_id", "lines", "last_landed_at", "last_event_time")
