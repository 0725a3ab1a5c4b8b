"""Camera metadata: reading the listings and deriving per-camera attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import CAMERAS


def read_cameras(spark: SparkSession, path: str) -> DataFrame:
    """Camera listings from Parquet files, with the declared schema."""
    return spark.read.schema(CAMERAS).parquet(path)


def read_cameras_csv(spark: SparkSession, path: str) -> DataFrame:
    """Camera listings from CSV with a header line, with the declared schema.

    An empty field is null; text keeps its case and outer spaces.
    """
    return (
        spark.read.schema(CAMERAS)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def metadata_zones(cameras: DataFrame) -> DataFrame:
    """``camera_id, metadata_zone``: the one distinct non-null zone among a camera's listings.

    A camera whose listings name no zone, or two or more different zones,
    has no metadata zone (it is left out).
    """
    return (
        cameras.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(F.collect_set("zone").alias("_zones"))
        .where(F.size("_zones") == 1)
        .select("camera_id", F.col("_zones")[0].alias("metadata_zone"))
    )


def usable_position(lat: str = "latitude", lon: str = "longitude"):
    """A listed position is usable when both parts are set and it is not exactly 0.0, 0.0."""
    la, lo = F.col(lat), F.col(lon)
    return la.isNotNull() & lo.isNotNull() & ~((la == 0.0) & (lo == 0.0))


def camera_positions(cameras: DataFrame) -> DataFrame:
    """``camera_id, latitude, longitude``: the one distinct usable position of each camera.

    Cameras with no usable position, or with several, are left out.
    """
    return (
        cameras.where(F.col("camera_id").isNotNull() & usable_position())
        .groupBy("camera_id")
        .agg(F.collect_set(F.struct("latitude", "longitude")).alias("_pos"))
        .where(F.size("_pos") == 1)
        .select("camera_id", F.col("_pos")[0]["latitude"].alias("latitude"),
                F.col("_pos")[0]["longitude"].alias("longitude"))
    )


def listed_ids(cameras: DataFrame) -> DataFrame:
    """Distinct non-null camera ids of the listings."""
    return cameras.where(F.col("camera_id").isNotNull()).select("camera_id").distinct()
