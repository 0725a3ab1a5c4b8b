"""Declared schemas of the inputs and outputs.

Readers never infer: a declared schema keeps types stable across files and
is required by streaming file sources anyway.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One camera reading as the raw table stores it.  ``timestamp`` is event time
# as text; ``landed_at`` is when the row reached the raw zone.
READING_FIELDS = [
    StructField("camera_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("zone", StringType()),
    StructField("vehicle_count", LongType()),
    StructField("avg_speed", DoubleType()),
    StructField("congestion_index", DoubleType()),
    StructField("status", StringType()),
]
READINGS = StructType(READING_FIELDS + [StructField("landed_at", TimestampType())])

# The seven fields of one JSON record, as delivered by a camera.
READING_RECORD = StructType(READING_FIELDS)
READING_KEYS = [f.name for f in READING_FIELDS]

# One line of a landed delivery file.
LINES = StructType(
    [
        StructField("record_seq", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)
LINE_META = ["record_seq", "source_file", "line_no", "landed_at"]

# Camera metadata, one row per listing.
CAMERAS = StructType(
    [
        StructField("camera_id", StringType()),
        StructField("zone", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("installation_year", IntegerType()),
    ]
)

# The 5-minute KPI table, in stored column order.
KPI_COLUMNS = [
    "zone",
    "avg_speed",
    "vehicle_count_total",
    "rolling_congestion_index",
    "critical_flag",
    "window_start",
    "window_end",
]
KPIS = StructType(
    [
        StructField("zone", StringType()),
        StructField("avg_speed", DoubleType()),
        StructField("vehicle_count_total", LongType()),
        StructField("rolling_congestion_index", DoubleType()),
        StructField("critical_flag", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
    ]
)

HOURLY_COLUMNS = ["zone", "hourly_congestion", "window_start", "window_end"]
