"""Keyed JSON records for a keyed stream or topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.schemas import READING_KEYS, READING_RECORD


def encode_keyed(readings: DataFrame) -> DataFrame:
    """``key`` = camera id, ``value`` = the reading as one JSON object (UTF-8 text).

    The event time stays the original text, so decoding gives back exactly
    the seven values; null fields are left out of the object.
    """
    return readings.select(
        F.col("camera_id").alias("key"),
        F.to_json(F.struct(*[F.col(k) for k in READING_KEYS])).alias("value"),
    )


def decode_keyed(records: DataFrame) -> DataFrame:
    """The seven reading columns back from keyed JSON records."""
    return records.select(F.from_json("value", READING_RECORD).alias("_r")).select("_r.*")


def publish_keyed(records: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Send keyed records to a Kafka topic, or append them to a folder where no broker exists.

    Send errors propagate; nothing is swallowed or retried silently.
    """
    if kafka_servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", target)
            .save()
        )
    else:
        records.write.mode("append").parquet(target)
