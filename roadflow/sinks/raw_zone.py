"""Compaction of the landed raw zone into a lasting, typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.operators.joins import small_side
from roadflow.schemas import LINE_META, READING_FIELDS
from roadflow.session import file_system
from roadflow.sinks.tables import store
from roadflow.sources.lines import typed_fields, with_variant

# Line text that one table file may hold; Parquet makes it several times smaller.
FILE_TEXT_BYTES = 128_000_000


def compact_lines(lines: DataFrame, path: str, table: str, quarantine_table: str) -> DataFrame:
    """Write delivered lines to the typed table ``table`` and, where they are not JSON objects, to ``quarantine_table``.

    Both tables lie under ``path``, one partition for each ``landing_date``,
    and any session that shares the catalog reads them by name.  ``lines`` must hold all
    lines of the dates that it mentions: these dates are replaced and others
    stay, so a repeated run changes nothing and one that was stopped is simply run again.

    However many small files the lines came in, a date gets one file for each
    ``FILE_TEXT_BYTES`` of text or part of them.  Each line is parsed once, and
    each task writes one file, so a busy date is spread over many tasks.

    Returns ``landing_date, delivery_files, files``: the distinct source files of each date and the files it may take.
    """
    spark = lines.sparkSession
    dated = lines.withColumn("landing_date", F.to_date("landed_at"))
    files = F.greatest(F.ceil(F.sum(F.octet_length("line")) / FILE_TEXT_BYTES), F.lit(1))
    days = store(dated.groupBy("landing_date").agg(F.count_distinct("source_file").alias("delivery_files"), files.alias("files")), "landing-dates")
    tasks = days.agg(F.sum("files")).first()[0] or 1
    before = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each date
    places = days.select(F.col("landing_date").alias("_date"), "files", F.coalesce(F.sum("files").over(before), F.lit(0)).alias("_first"))
    placed = dated.join(small_side(places), F.col("landing_date").eqNullSafe(F.col("_date")))
    file = (F.col("_first") + F.pmod(F.xxhash64("source_file", "line_no"), "files")).cast("int")
    parsed = with_variant(placed.repartitionById(tasks, file))
    rows = parsed.select(
        *LINE_META, *typed_fields(), F.when(~F.col("_is_object"), F.col("line")).alias("text"),
        F.when(F.col("_is_object"), "readings").otherwise("rejected").alias("outcome"), "landing_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "landing_date").parquet(path)
    _register(spark, table, f"{path}/outcome=readings", rows.select(*LINE_META, *(f.name for f in READING_FIELDS), "landing_date"))
    _register(spark, quarantine_table, f"{path}/outcome=rejected", rows.select(*LINE_META, "text", "landing_date"))
    return days


def _register(spark: SparkSession, name: str, path: str, rows: DataFrame) -> None:
    """Make ``name`` show the landing dates stored under ``path``, with the columns of ``rows``."""
    files, folder = file_system(spark, path)
    files.mkdirs(folder)  # there even if no line had this outcome
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (landing_date) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def compaction_report(days: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Per landing date: delivery files, rows of both tables and the files that hold the date's readings.

    The tables are read by name in the session of ``days``.
    """
    spark = days.sparkSession
    none = F.lit(None).cast("string")
    rows = spark.table(table).select("landing_date", F.col("_metadata.file_path").alias("file"), F.lit(1).alias("reading"))
    rejected = spark.table(quarantine_table).select("landing_date", none.alias("file"), F.lit(0).alias("reading"))
    per_file = rows.unionByName(rejected).groupBy("landing_date", "file").agg(F.sum("reading").alias("readings"), F.count("*").alias("n"))
    counts = per_file.groupBy(F.col("landing_date").alias("_date")).agg(
        F.sum("readings").alias("readings"), F.sum(F.col("n") - F.col("readings")).alias("rejected"), F.count("file").alias("table_files"))
    met = days.join(counts, F.col("landing_date").eqNullSafe(F.col("_date")), "left")
    return met.select("landing_date", "delivery_files", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "rejected", "table_files")))
