"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders that this process made and may therefore remove.
_MADE: set[str] = set()
# Scratch folder of a local session that names no shared folder (tests, notebooks).
_LOCAL_BASE: str | None = None


def use_utc(spark: SparkSession) -> None:
    """Event times and outputs are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "roadflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local session without the setting gets a fresh folder of its own,
    which is then registered as the checkpoint directory.
    """
    global _LOCAL_BASE
    own = _LOCAL_BASE if _is_local(spark) else None
    base = spark.conf.get(CHECKPOINT_CONF, None) or own or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage the executors can reach"
        )
    _LOCAL_BASE = tempfile.mkdtemp(prefix="roadflow-")
    spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_BASE, "checkpoints"))
    return _LOCAL_BASE


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_join(base, "checkpoints"))
    return base


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return new_dir(_join(ensure_checkpoint_dir(spark), "runs"), purpose)


def new_dir(parent: str, purpose: str) -> str:
    """A name for a folder in ``parent`` that no other run uses; ``discard`` may remove it later."""
    path = _join(parent, f"{purpose}-{uuid.uuid4().hex[:12]}")
    _MADE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_dir`` or ``new_dir`` named in this process; any other path is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    files, folder = file_system(spark, path)
    files.delete(folder, True)
    _MADE.remove(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it wants it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])
