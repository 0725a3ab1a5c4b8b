"""Camera outages, opened while a camera is silent and closed when it returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.time import add_seconds, floor_time, micros_between
from roadflow.session import discard, run_dir
from roadflow.sinks.tables import read_if_exists, store_at, upsert_partitions
from roadflow.sources.lines import signs_of_life

OUTAGES = "camera_id string, outage_start timestamp, outage_end timestamp"
_BUCKETS = 16


def track_outages(out_path: str, state_path: str, max_silence_hours: int = 6):
    """``foreachBatch`` function that keeps the outage table and each camera's last sign of life.

    Within a batch, signs are reduced to the first and last of each stretch as
    long as the silence that counts, since no outage fits into one; so a busy
    camera brings few rows to the ordered pass.  Outages are written before the
    last signs, and both are upserts, so a batch that is replayed after a stop
    writes the same rows again.
    """
    silence = max_silence_hours * 3600

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch = run_dir(spark, "signs")
        stretch = floor_time("landed_at", silence)
        signs = signs_of_life(batch).groupBy("camera_id", stretch.alias("_stretch")).agg(
            F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        signs = store_at(signs.drop("_stretch"), f"{scratch}/batch")
        now = batch.agg(F.max("landed_at")).first()[0]
        seen = read_if_exists(spark, state_path)
        earlier = signs.where("false") if seen is None else seen.select("camera_id", F.col("last_sign").alias("first"), F.col("last_sign").alias("last"))

        returning = signs.unionByName(earlier.join(signs, "camera_id", "left_semi"))
        before = Window.partitionBy("camera_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        gaps = returning.withColumn("outage_start", F.max("last").over(before)).where(micros_between("first", "outage_start") > silence * 1_000_000)
        closed = gaps.select("camera_id", "outage_start", F.col("first").alias("outage_end"))

        latest = store_at(signs.unionByName(earlier).groupBy("camera_id").agg(F.max("last").alias("last_sign")), f"{scratch}/latest")
        silent = latest.where(add_seconds("last_sign", silence) < F.lit(now)).select(
            "camera_id", F.col("last_sign").alias("outage_start"), F.lit(None).cast("timestamp").alias("outage_end"))
        known = read_if_exists(spark, out_path)
        if known is not None:
            silent = silent.join(known.where("outage_end is null"), ["camera_id", "outage_start"], "left_anti")
        upsert_partitions(closed.unionByName(silent).withColumn("start_date", F.to_date("outage_start")), out_path,
                          ["camera_id", "outage_start"], "start_date")
        moved = latest.join(signs.select("camera_id").distinct(), "camera_id", "left_semi")
        upsert_partitions(moved.withColumn("_bucket", F.pmod(F.hash("camera_id"), F.lit(_BUCKETS))), state_path, ["camera_id"], "_bucket")
        discard(spark, scratch)

    return apply


def stream_outages(lines: DataFrame, checkpoint: str, out_path: str, state_path: str, max_silence_hours: int = 6):
    """Writer keeping a table of all silences longer than ``max_silence_hours``; open ones have no ``outage_end``."""
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(track_outages(out_path, state_path, max_silence_hours))


def read_outages(spark: SparkSession, path: str) -> DataFrame:
    found = read_if_exists(spark, path)
    return spark.createDataFrame([], OUTAGES) if found is None else found.select("camera_id", "outage_start", "outage_end")
