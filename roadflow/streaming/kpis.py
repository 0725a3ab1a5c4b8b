"""Streaming 5-minute zone KPIs and critical alerts.

The stream keeps the additive window state (exact integer sums and counts)
in the state store; every trigger emits the windows it touched with their
complete totals, so a KPI row can be rewritten at any time from state
alone, however late its readings arrive.  Tables are partitioned by window
date and upserted partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.time import floor_time
from roadflow.operators.kpis import FIVE_MINUTES, kpis_from_state, state_aggs
from roadflow.schemas import KPI_COLUMNS
from roadflow.sinks.tables import upsert_partitions
from roadflow.sources.lines import parse_lines
from roadflow.sources.readings import timed

KEYS = ["window_start", "zone"]


def zone_window_state(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming additive state per (5-minute window, zone) over parsed object lines.

    Without a watermark every reading counts, however late, and state grows
    with the number of (window, zone) pairs.  With one, windows older than
    the watermark are finalized and evicted from state, and readings behind
    it are dropped: bounded state for a stream that runs for years.
    """
    typed, _ = parse_lines(lines)
    rows = timed(typed)
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
        # The watermark follows the window itself; a column taken from it would lose it.
        state = rows.groupBy(F.window("event_time", "5 minutes").alias("_w"), "zone").agg(*state_aggs())
        return state.withColumn("window_start", F.col("_w.start")).drop("_w")
    return rows.groupBy(floor_time("event_time", FIVE_MINUTES).alias("window_start"), "zone").agg(*state_aggs())


def _dated(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("window_date", F.to_date("window_start"))


def upsert_kpis(kpi_path: str | None, alerts_path: str | None):
    """``foreachBatch`` function: upsert touched windows into the KPI table and the alert table.

    A window that falls back to NORMAL is deleted from the alert table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = _dated(kpis_from_state(batch))
        if kpi_path:
            upsert_partitions(touched, kpi_path, KEYS, "window_date")
        if alerts_path:
            upsert_partitions(touched, alerts_path, KEYS, "window_date",
                              keep=F.col("critical_flag") == "CRITICAL")

    return apply


def stream_kpis(lines: DataFrame, checkpoint: str, kpi_path: str | None = None, alerts_path: str | None = None,
                watermark: str | None = None):
    """Writer keeping the KPI table (and optionally the alert table) current as lines stream in.

    By default there is no watermark: every parsed line counts however late
    its event time, exactly as the batch job would count it, and state grows
    with the number of (window, zone) pairs (time span times zones, not
    reading volume).  Pass ``watermark`` to bound state instead.
    """
    return (
        zone_window_state(lines, watermark)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_kpis(kpi_path, alerts_path))
    )


def read_kpi_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*KPI_COLUMNS)


def _timed_lines(lines: DataFrame) -> DataFrame:
    typed, _ = parse_lines(lines)
    return timed(typed)


def _far_ahead(minutes: int):
    return F.col("event_time") > F.col("landed_at") + F.expr(f"INTERVAL {minutes} MINUTES")


def set_aside_readings(lines: DataFrame, out_path: str, checkpoint: str, max_ahead_minutes: int = 240):
    """Writer storing the readings stamped too far ahead of their arrival for ``append_final_kpis``, as they are."""
    return (
        _timed_lines(lines).where(_far_ahead(max_ahead_minutes))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )


def append_final_kpis(lines: DataFrame, out_path: str, checkpoint: str, watermark: str = "4 hours",
                      max_ahead_minutes: int = 240):
    """Writer emitting each 5-minute zone window once, final, after the event-time watermark passes it.

    Readings behind the watermark are dropped by design.  A reading stamped
    more than ``max_ahead_minutes`` ahead of its arrival (a wrong camera
    clock, e.g. a year in the future) would drag the watermark forward and
    discard everything after it, so such readings are kept out of this view;
    ``set_aside_readings`` stores them.
    """
    rows = _timed_lines(lines).where(~_far_ahead(max_ahead_minutes))
    state = (
        rows.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "5 minutes").alias("_w"), "zone")
        .agg(*state_aggs())
        .withColumn("window_start", F.col("_w.start"))
        .drop("_w")
    )
    return (
        kpis_from_state(state)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
