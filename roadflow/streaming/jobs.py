"""Runnable streaming jobs.

Each job reads delivered-line files from ``source`` as a stream, runs until
everything available has been processed (``availableNow``), and returns the
job's output table read back.  Progress and state live in checkpoints under
``out_dir``; calling the job again with the same ``out_dir`` resumes from
them, taking only files that arrived since.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.kpis import zone_kpis
from roadflow.session import ensure_checkpoint_dir, use_utc
from roadflow.sinks.tables import replace_table
from roadflow.sources.readings import read_readings_table
from roadflow.streaming import kpis as sk
from roadflow.streaming import landing
from roadflow.streaming import lines as sl
from roadflow.streaming import outages as so
from roadflow.streaming.source import line_stream, run_to_end


def _prepare(spark: SparkSession) -> None:
    use_utc(spark)
    ensure_checkpoint_dir(spark)


def land_reading_stream(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Land delivered lines as JSON-lines files in ``out_dir/raw``, exactly once."""
    _prepare(spark)
    raw = f"{out_dir}/raw"
    run_to_end(landing.land_lines(line_stream(spark, source, max_files), raw, f"{out_dir}/_checkpoints/landing"))
    return landing.read_landed(spark, raw).select("source_file", "line_no", "record_seq", "landed_at", "line")


def landing_to_kpis(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Land delivered lines, register them as the typed raw table, and replace the KPI table built from it.

    Returns the KPI table, read by its three-part name.  The tables are named
    after ``out_dir``; calling again without new lines gives the same table.
    """
    land_reading_stream(spark, source, out_dir, max_files)
    name = re.sub(r"\W", "_", out_dir.rstrip("/").rsplit("/", 1)[-1])
    landing.register_landed_readings(spark, f"raw_{name}", f"{out_dir}/raw")
    replace_table(zone_kpis(read_readings_table(spark, f"raw_{name}")), f"kpis_{name}", f"{out_dir}/kpis")
    return spark.table(f"spark_catalog.{spark.catalog.currentDatabase()}.kpis_{name}")


def stream_parsed_readings(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Parse lines into the typed table ``out_dir/typed``; non-objects go to ``out_dir/quarantine``."""
    _prepare(spark)
    typed = f"{out_dir}/typed"
    run_to_end(sl.stream_typed(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/typed",
                               typed, f"{out_dir}/quarantine"))
    return sl.read_batches(spark, typed)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return sl.read_batches(spark, f"{out_dir}/quarantine")


def stream_zone_kpis(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Keep the 5-minute zone KPI table ``out_dir/kpis`` current; return it."""
    _prepare(spark)
    run_to_end(sk.stream_kpis(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/kpis",
                              kpi_path=f"{out_dir}/kpis"))
    return sk.read_kpi_table(spark, f"{out_dir}/kpis")


def stream_critical_alerts(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Keep the table of currently critical windows ``out_dir/alerts`` current; return it."""
    _prepare(spark)
    run_to_end(sk.stream_kpis(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/alerts",
                              alerts_path=f"{out_dir}/alerts"))
    return sk.read_kpi_table(spark, f"{out_dir}/alerts")


def stream_append_zone_kpis(spark: SparkSession, source: str, out_dir: str, max_files: int = 1,
                            watermark: str = "4 hours") -> DataFrame:
    """Emit final 5-minute zone windows to ``out_dir/final`` once the watermark passes them.

    Readings stamped far ahead of their arrival go to ``out_dir/ahead``.
    """
    _prepare(spark)
    out = f"{out_dir}/final"
    run_to_end(sk.append_final_kpis(line_stream(spark, source, max_files), out,
                                    f"{out_dir}/_checkpoints/final", watermark))
    run_to_end(sk.set_aside_readings(line_stream(spark, source, max_files), f"{out_dir}/ahead",
                                     f"{out_dir}/_checkpoints/ahead"))
    return spark.read.parquet(out)


def stream_dedupe_lines(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Keep the first delivery of each record sequence number in ``out_dir/deduped``."""
    _prepare(spark)
    out = f"{out_dir}/deduped"
    run_to_end(sl.stream_dedupe(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/dedupe", out))
    return sl.read_deduped(spark, out)


def stream_camera_last_seen(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Track per camera the lines sent, last arrival and last valid event time in ``out_dir/cameras``."""
    _prepare(spark)
    out = f"{out_dir}/cameras"
    run_to_end(sl.stream_last_seen(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/cameras", out))
    return sl.read_last_seen(spark, out)


def stream_redelivery_delays(spark: SparkSession, source: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Note in ``out_dir/delays`` how long after its first delivery each redelivered record comes again."""
    _prepare(spark)
    out = f"{out_dir}/delays"
    run_to_end(sl.stream_redeliveries(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/delays", out, f"{out_dir}/first"))
    return sl.read_batches(spark, out)


def stream_camera_outages(spark: SparkSession, source: str, out_dir: str, max_files: int = 1, max_silence_hours: int = 6) -> DataFrame:
    """Keep the outages of all cameras in ``out_dir/outages``, open ones included."""
    _prepare(spark)
    out = f"{out_dir}/outages"
    run_to_end(so.stream_outages(line_stream(spark, source, max_files), f"{out_dir}/_checkpoints/outages", out, f"{out_dir}/last_signs", max_silence_hours))
    return so.read_outages(spark, out)
