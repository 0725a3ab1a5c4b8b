"""Jobs that write: the ETL job, publishing, exports, incremental merge, reconciliation.

Library entry points take table names, paths and connection settings as
arguments.  The ``(spark, data_dir)`` variants run a job end to end over a
data folder, writing into a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``), and return what was written, read back.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import kpis as kpi_ops
from roadflow.operators.curation import curate
from roadflow.operators import quality as q_ops
from roadflow.operators import reports as rep
from roadflow.operators.sketches import speed_sketches, weekly_percentiles
from roadflow.plans import tables as t
from roadflow.plans.tables import job
from roadflow.schemas import KPI_COLUMNS, KPIS, READINGS
from roadflow.session import ensure_checkpoint_dir, run_dir, use_utc
from roadflow.sinks.files import read_alerts_csv, read_report_csv, write_alerts_csv, write_report_csv
from roadflow.sinks.jdbc import CONNECTIONS, read_jdbc, write_jdbc
from roadflow.sinks.keyed import encode_keyed, publish_keyed
from roadflow.sinks.raw_zone import compact_lines, compaction_report
from roadflow.sinks.tables import read_if_exists, replace_table, store, upsert_partitions
from roadflow.sources.catalog import register_files
from roadflow.sources.lines import parse_lines
from roadflow.sources.readings import read_readings_table, timed, with_event_time

UTC = dt.timezone.utc
# Incremental merge cutoff: rows landed from 16 March 2026 arrive as the new batch.
MERGE_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=UTC)


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# ------------------------------------------------------------------ ETL job


def run_etl(spark: SparkSession, raw_table: str, kpi_table: str, hourly_table: str, alerts_path: str,
            kpi_path: str | None = None, hourly_path: str | None = None, flag: str = "CRITICAL") -> DataFrame:
    """Raw table -> 5-minute zone KPIs (replaced each run) -> hourly congestion -> alert export.

    The raw table is read by catalog name and held to the declared schema.
    The KPI table is replaced, unpartitioned; the hourly table is written
    with flat ``window_start``/``window_end``; the alert CSV is taken from the
    written KPI table (not a second evaluation of the raw data), so the
    export always agrees with the table.  Re-running gives the same outputs.
    """
    raw = read_readings_table(spark, raw_table)
    state = store(kpi_ops.window_state(with_event_time(raw), ["zone"]), "window-state")  # the only pass over the raw table
    replace_table(kpi_ops.kpis_from_state(state), kpi_table, kpi_path)
    hourly = kpi_ops.rollup_state(state, ["zone"], kpi_ops.ONE_HOUR)
    replace_table(kpi_ops.hourly_from_state(hourly), hourly_table, hourly_path)
    written = spark.table(kpi_table)
    write_alerts_csv(written.where(F.col("critical_flag") == F.lit(flag)), alerts_path)
    return spark.table(kpi_table).select(*KPI_COLUMNS)


def _register_raw(spark: SparkSession, data_dir: str) -> str:
    name = _name("raw_camera_readings")
    register_files(spark, name, t.table_path(data_dir, "camera_readings"), source="parquet", schema=READINGS)
    return name


def _etl_into(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = run_dir(spark, "etl")
    out = {
        "raw": _register_raw(spark, data_dir),
        "kpi": _name("traffic_kpis"),
        "hourly": _name("hourly_congestion"),
        "alerts": f"{base}/critical_alerts",
    }
    run_etl(spark, out["raw"], out["kpi"], out["hourly"], out["alerts"],
            kpi_path=f"{base}/traffic_kpis", hourly_path=f"{base}/hourly_congestion")
    return out


@job
def etl_zone_kpis(spark, data_dir):
    """Run the ETL job over the folder's raw readings; return the KPI table as written."""
    return spark.table(_etl_into(spark, data_dir)["kpi"]).select(*KPI_COLUMNS)


# ------------------------------------------------------------------ publish


def publish_kpis(spark: SparkSession, kpi_table: str, url: str, target_table: str,
                 properties: dict[str, str] | None = None, num_partitions: int = CONNECTIONS,
                 column_types: str | None = None) -> DataFrame:
    """Copy the KPI table, read by catalog name, over JDBC, replacing the target table.

    Returns the target table read back over the same connection.
    """
    kpis = spark.table(kpi_table).select(*KPI_COLUMNS)
    write_jdbc(kpis, url, target_table, properties, column_types, num_partitions)
    back = read_jdbc(spark, url, target_table, properties, "window_start", kpis, num_partitions)
    return back.select(*KPI_COLUMNS)


@job
def publish_kpis_db(spark, data_dir):
    """ETL, then publish the KPI table to an embedded (in-process) Derby database in the run folder."""
    names = _etl_into(spark, data_dir)
    db = run_dir(spark, "reporting-db")
    url = f"jdbc:derby:{db}/reporting;create=true"
    kpi_table = f"spark_catalog.{spark.catalog.currentDatabase()}.{names['kpi']}"
    return publish_kpis(spark, kpi_table, url, "TRAFFIC_KPI", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


# ------------------------------------------------------------------ exports


def export_critical_alerts(kpis: DataFrame, path: str, flag: str = "CRITICAL") -> DataFrame:
    """Write the windows flagged ``flag`` as a CSV folder (replacing it) and read it back."""
    write_alerts_csv(kpis.where(F.col("critical_flag") == F.lit(flag)).select(*KPI_COLUMNS), path)
    return read_alerts_csv(kpis.sparkSession, path, KPIS)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as fully quoted CSV with ``UTC`` times (replacing the folder) and read it back."""
    write_report_csv(report, path)
    return read_report_csv(report.sparkSession, path, report.schema)


@job
def export_critical_alerts_csv(spark, data_dir, flag: str = "CRITICAL"):
    """Export the critical windows as CSV into a run folder and read the export back."""
    kpis = kpi_ops.zone_kpis(t.readings(spark, data_dir))
    return export_critical_alerts(kpis, f"{run_dir(spark, 'alerts')}/critical_alerts", flag)


@job
def export_report_csv(spark, data_dir):
    """Export vehicles per hour as fully quoted CSV into a run folder and read it back."""
    report = rep.vehicles_per_hour(kpi_ops.zone_kpis(t.readings(spark, data_dir)))
    return export_report(report, f"{run_dir(spark, 'report')}/vehicles_per_hour").orderBy("hour_bucket")


# ---------------------------------------------------------- incremental merge


def merge_batch(spark: SparkSession, new_readings: DataFrame, batch_id: str, state_path: str,
                kpi_path: str) -> DataFrame:
    """Merge one batch of newly landed readings into the KPI table; return the table.

    The batch is reduced to its additive 5-minute state (exact sums and
    counts per window and zone), which is stored as the batch's own
    partition of the state table: merging the same batch again replaces
    that partition, so a repeated merge changes nothing.  Every window the
    batch touches is then recomputed from the state of all batches, which
    equals recomputing it from all readings because the state is exact and
    additive, and upserted into the KPI table (partitioned by window date,
    only touched dates are rewritten).  The raw table is never rescanned.
    Windows no batch touched keep their rows; no row is ever deleted.
    """
    ensure_checkpoint_dir(spark)
    state = kpi_ops.window_state(with_event_time(new_readings), ["zone"]).withColumn("batch", F.lit(batch_id))
    (
        state.repartition("window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(state_path)
    )
    stored = spark.read.schema(state.schema).parquet(state_path)
    touched = stored.where(F.col("batch") == F.lit(batch_id)).select(
        F.col("window_start").alias("_tw"), F.col("zone").alias("_tz")
    )
    affected = stored.join(
        touched, on=(stored["window_start"] == touched["_tw"]) & stored["zone"].eqNullSafe(touched["_tz"]),
        how="left_semi",
    )
    totals = affected.groupBy("window_start", "zone").agg(*kpi_ops.merge_aggs())
    rows = kpi_ops.kpis_from_state(totals).withColumn("window_date", F.to_date("window_start"))
    upsert_partitions(rows, kpi_path, ["window_start", "zone"], "window_date")
    merged = read_if_exists(spark, kpi_path)
    return (merged if merged is not None else rows.where("false")).select(*KPI_COLUMNS)


@job
def kpi_incremental_merge(spark, data_dir, cutoff: dt.datetime = MERGE_CUTOFF):
    """Build the KPI table from rows landed before ``cutoff``, then merge the rows landed after."""
    readings = t.readings(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp")
    base = run_dir(spark, "merge")
    state_path, kpi_path = f"{base}/window_state", f"{base}/traffic_kpis"
    stamp = cutoff.strftime("%Y%m%dT%H%M%S")
    merge_batch(spark, readings.where(F.col("landed_at") < cut), f"before-{stamp}", state_path, kpi_path)
    return merge_batch(spark, readings.where(F.col("landed_at") >= cut), f"from-{stamp}", state_path, kpi_path)


# ------------------------------------------------------------ reconciliation


def reconcile(readings: DataFrame, kpis: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row checking that vehicle totals and critical counts agree across outputs.

    The four sources are tagged and unioned, then reduced by one global
    aggregate, so each is scanned once and nothing is joined.
    """
    hourly = rep.vehicles_per_hour(kpis)
    tagged = (
        timed(readings).select(F.lit("readings").alias("_src"), F.col("vehicle_count").alias("_v"),
                               F.lit(False).alias("_crit"))
        .unionByName(kpis.select(F.lit("kpis").alias("_src"), F.col("vehicle_count_total").alias("_v"),
                                 (F.col("critical_flag") == "CRITICAL").alias("_crit")))
        .unionByName(hourly.select(F.lit("hourly").alias("_src"), F.col("vehicles").alias("_v"),
                                   F.lit(False).alias("_crit")))
        .unionByName(alerts.select(F.lit("alerts").alias("_src"), F.lit(None).cast("long").alias("_v"),
                                   F.lit(False).alias("_crit")))
    )
    src = F.col("_src")
    row = tagged.agg(
        F.sum(F.when(src == "readings", F.col("_v"))).alias("reading_vehicles"),
        F.sum(F.when(src == "kpis", F.col("_v"))).alias("kpi_vehicles"),
        F.sum(F.when(src == "hourly", F.col("_v"))).alias("hourly_vehicles"),
        F.count_if((src == "kpis") & F.col("_crit")).alias("critical_windows"),
        F.count_if(src == "alerts").alias("alert_rows"),
    )
    consistent = (
        (F.col("reading_vehicles") == F.col("kpi_vehicles"))
        & (F.col("kpi_vehicles") == F.col("hourly_vehicles"))
        & (F.col("critical_windows") == F.col("alert_rows"))
    )
    return row.select(
        "reading_vehicles", "kpi_vehicles", "hourly_vehicles", "critical_windows", "alert_rows",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


@job
def kpi_reconciliation(spark, data_dir):
    """Run the ETL job, then reconcile the raw readings, KPI table, hourly report and alert export."""
    names = _etl_into(spark, data_dir)
    alerts = read_alerts_csv(spark, names["alerts"], KPIS)
    return reconcile(t.readings(spark, data_dir), spark.table(names["kpi"]), alerts)


# ------------------------------------------------------- validation, parsing


@contextlib.contextmanager
def both_files_open(spark: SparkSession):
    """Let a task write to the files of both outcomes in turn; otherwise it would first sort its rows by outcome, in memory."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def validate_into(readings: DataFrame, cameras: DataFrame, validated_table: str, quarantine_table: str,
                  path: str) -> DataFrame:
    """Validate every reading once; clean rows go to one table, failing rows (with codes) to another.

    Both tables are partitions of one write, so the readings are checked
    in a single pass.  Returns every row with its problem codes.
    """
    checked = q_ops.validate(readings, cameras).withColumn(
        "outcome", F.when(F.size("problems") == 0, "validated").otherwise("quarantine")
    )
    spark = readings.sparkSession
    with both_files_open(spark):
        checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    rows = checked.drop("outcome")
    for table, outcome in ((validated_table, "validated"), (quarantine_table, "quarantine")):
        folder = f"{path}/outcome={outcome}"
        spark.createDataFrame([], rows.schema).write.mode("append").parquet(folder)  # there even if no reading has this outcome
        register_files(spark, table, folder, schema=rows.schema)
    return spark.read.schema(checked.schema).parquet(path).drop("outcome")


@job
def validate_readings(spark, data_dir):
    """Validate every reading into validated and quarantine tables; return all rows with their codes."""
    base = run_dir(spark, "validate")
    return validate_into(t.readings(spark, data_dir), t.cameras(spark, data_dir),
                         _name("validated_readings"), _name("quarantined_readings"), f"{base}/checked")


def scan_lines_into(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Typed readings from delivered lines; lines that are not JSON objects go to a quarantine folder."""
    typed, bad = parse_lines(lines)
    bad.select("source_file", "line_no", "text").write.mode("overwrite").parquet(quarantine_path)
    return typed


@job
def scan_json_readings(spark, data_dir):
    """Type the delivered lines; non-object lines go to a quarantine folder."""
    return scan_lines_into(t.lines(spark, data_dir), f"{run_dir(spark, 'scan')}/quarantine")


@job
def compact_raw_zone(spark, data_dir):
    """Turn the lines of many small landed files into a typed raw table with few files for each landing date.

    Returns what a new session finds in the table for each date.
    """
    table, quarantine = _name("raw_readings"), _name("rejected_lines")
    base = run_dir(spark, "raw-zone")
    compact_lines(t.lines(spark, data_dir), f"{base}/lines", table, quarantine).write.parquet(f"{base}/dates")
    fresh = spark.newSession()
    use_utc(fresh)
    return compaction_report(fresh.read.parquet(f"{base}/dates"), table, quarantine)


def curate_into(readings: DataFrame, curated_table: str, quarantine_table: str, path: str) -> DataFrame:
    """Write the curated table, and distinct readings without an event time, unchanged, to a quarantine table.

    Returns the curated table.
    """
    distinct = store(q_ops.dedupe_readings(readings), "distinct-readings")
    untimed = with_event_time(distinct).where("event_time is null").drop("event_time")
    replace_table(untimed, quarantine_table, f"{path}/quarantine")
    return replace_table(curate(distinct), curated_table, f"{path}/curated")


@job
def curated_readings(spark, data_dir):
    """Each distinct reading once, typed, with one spelling per zone and without impossible measures."""
    return curate_into(t.readings(spark, data_dir), _name("curated_readings"), _name("untimed_readings"), run_dir(spark, "curated"))


# ------------------------------------------------------------- keyed records


@job
def encode_keyed_readings(spark, data_dir):
    """Encode every reading as a keyed JSON record, publish to a folder, and read the records back."""
    target = f"{run_dir(spark, 'keyed')}/readings_topic"
    publish_keyed(encode_keyed(t.readings(spark, data_dir)), target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ stored summaries


def add_speed_sketches(readings, path: str):
    """Store one speed summary for each zone and event date of ``readings``; summaries of the same dates are replaced."""
    spark = readings.sparkSession
    speed_sketches(readings).repartition("event_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    return spark.read.parquet(path)


@job
def speed_sketches_by_zone_day(spark, data_dir):
    """Store a small speed summary for each zone and day, and answer weekly percentiles from the summaries alone."""
    return weekly_percentiles(add_speed_sketches(t.readings(spark, data_dir), f"{run_dir(spark, 'speed-sketches')}/sketches"))
