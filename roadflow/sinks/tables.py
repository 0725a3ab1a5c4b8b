"""Table writers: catalog table replacement and partition-level upserts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import discard, file_system, new_dir, run_dir


def replace_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace table ``name`` with ``df``'s rows, unpartitioned unless asked.

    On a catalog that supports atomic replacement (a V2 catalog such as an
    Iceberg one) this is ``CREATE OR REPLACE``; on the built-in catalog it
    is an overwriting ``saveAsTable``, at ``path`` when one is given.
    Returns the table as read back.
    """
    spark = df.sparkSession
    if _supports_replace(spark, name):
        writer = df.writeTo(name)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
    else:
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    return spark.table(name)


def _supports_replace(spark: SparkSession, name: str) -> bool:
    parts = name.split(".")
    if len(parts) < 3 or parts[0] == "spark_catalog":
        return False
    return spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder in the shared folder and read back, for results that are used several times."""
    return store_at(df, run_dir(df.sparkSession, purpose))


def store_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_partitions(touched: DataFrame, path: str, keys: list[str], partition_col: str,
                      keep=None) -> None:
    """Upsert rows into a partitioned Parquet table, rewriting only the partitions they touch.

    ``touched`` holds the new version of every key it mentions; rows for
    which ``keep`` is false are deleted instead of written.  Each touched
    partition is rebuilt as (its rows minus the touched keys) plus the kept
    new rows.  The rebuilt partitions are first written in full to
    ``path/_pending`` and then replace the old ones.  If the job is stopped
    while they do, the next upsert finishes the replacement before anything
    else, so no row of a touched partition is lost.  Applying the same
    ``touched`` twice gives the same table, so a replayed micro-batch is
    harmless.  Keys match null-safely.  One job at a time may write a table.
    All files needed on the way are removed at the end.
    """
    spark = touched.sparkSession
    finish_upserts(spark, path, partition_col)
    # Written once: the rows are used several times below, and a stream's stateful stage must not run again for each.
    scratch = run_dir(spark, "upsert")
    touched = store_at(touched, scratch)
    parts = [r[0] for r in touched.select(partition_col).distinct().collect()]
    if parts:
        new_rows = touched.where(keep) if keep is not None else touched
        existing = read_if_exists(spark, path)
        if existing is not None:
            current = existing.where(F.col(partition_col).isin(parts))
            probe = touched.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            cond = None
            for k in keys:
                c = current[k].eqNullSafe(probe[f"_k_{k}"])
                cond = c if cond is None else cond & c
            survivors = current.join(probe, on=cond, how="left_anti")
            new_rows = survivors.unionByName(new_rows.select(*survivors.columns))
        pending = new_dir(f"{path}/_pending", "upsert")
        # A row without keys stands for each touched partition, so that one that loses all its rows is replaced, too.
        marks = touched.select(partition_col).distinct().withColumn("_row", F.lit(None).cast(new_rows.select(F.struct("*")).schema[0].dataType))
        rows = new_rows.select(partition_col, F.struct("*").alias("_row")).unionByName(marks)
        rows.repartition(partition_col).write.parquet(pending)
        _replace_partitions(spark, pending, path, partition_col)
        discard(spark, pending)
    discard(spark, scratch)


def _replace_partitions(spark: SparkSession, pending: str, path: str, partition_col: str) -> None:
    """Put the partitions written to ``pending`` in the place of the old ones, one file each."""
    stored = spark.read.parquet(pending)
    rows = stored.where("_row IS NOT NULL").select("_row.*")
    (
        rows.repartition(partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    emptied = stored.groupBy(partition_col).agg(F.count("_row").alias("n")).where("n = 0").collect()
    for part in emptied:
        rows.where("false").drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={part[0]}")


def finish_upserts(spark: SparkSession, path: str, partition_col: str) -> None:
    """Finish the upsert that an earlier run was stopped in, if its new partitions had been written in full.

    Its files belong to that run and stay; a mark keeps them from being applied again.
    """
    files, folder = file_system(spark, f"{path}/_pending")
    if not files.exists(folder):
        return
    for found in files.listStatus(folder):
        pending = found.getPath().toString()
        written, done = (file_system(spark, f"{pending}/{mark}")[1] for mark in ("_SUCCESS", "_REPLACED"))
        if files.exists(written) and not files.exists(done):
            _replace_partitions(spark, pending, path, partition_col)
            files.create(done).close()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path is missing or has no files yet.

    Any other failure to read it is raised, so that a table that cannot be
    read just now is never taken for an empty one and overwritten.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
