"""Loading the input tables of a data folder.

A data folder holds one Parquet dataset per table: ``camera_readings``,
``reading_lines`` and ``cameras``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import use_utc
from roadflow.sources.cameras import read_cameras
from roadflow.sources.lines import read_lines
from roadflow.sources.readings import read_readings


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "camera_readings"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "reading_lines"))


def cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cameras(spark, table_path(data_dir, "cameras"))


def job(fn):
    """Mark a function of (spark, data_dir) as a job: the session runs in UTC."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        use_utc(spark)
        return fn(spark, data_dir, *args, **kwargs)

    run.is_job = True
    return run


def all_jobs() -> dict:
    """Every job of ``(spark, data_dir)`` in the batch and write plans, by name."""
    from roadflow.plans import batch, jobs

    return {
        name: fn
        for module in (batch, jobs)
        for name, fn in vars(module).items()
        if callable(fn) and getattr(fn, "is_job", False)
    }
