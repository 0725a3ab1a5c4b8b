"""The raw reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.time import parse_event_time
from roadflow.schemas import READINGS


def conform(df: DataFrame, schema=READINGS) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings from Parquet files, with the declared schema."""
    return spark.read.schema(READINGS).parquet(path)


def read_readings_table(spark: SparkSession, name: str) -> DataFrame:
    """Raw readings from a catalog table, held to the declared schema."""
    return conform(spark.table(name))


def with_event_time(readings: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed event time (null when the text is not a valid time)."""
    return readings.withColumn(name, parse_event_time("timestamp"))


def timed(readings: DataFrame, name: str = "event_time") -> DataFrame:
    """Readings that have a valid event time, with that time in ``name``."""
    return with_event_time(readings, name).where(F.col(name).isNotNull())
