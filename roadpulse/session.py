"""Session set-up and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(app_name: str = "roadpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators rely on (UTC clock, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Every executor must be able to reach it, so there is no local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def ensure_shared_dir(spark: SparkSession, default: str) -> str:
    """Use the session's shared folder, setting ``default`` only when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        path = default
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_local_dir(spark: SparkSession) -> str:
    """The session's shared folder; a local session that has none gets a scratch folder.

    On a cluster a scratch folder would be invisible to the executors, so a missing
    setting is an error there.
    """
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            return ensure_shared_dir(spark, tempfile.mkdtemp(prefix="roadpulse-run-"))
    return shared_dir(spark)


def limit_python_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches that stay small even if each row holds a long text."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def limit_scan_splits(spark: SparkSession) -> None:
    """Read tables in small splits: readings take some twenty times more memory than in their compressed files.

    Tasks that sort or de-duplicate what they read then need as much memory for a large table as for a small one.
    """
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def write_folders_side_by_side(spark: SparkSession) -> None:
    """Let a task that writes a partitioned table keep a file open for each of its folders.

    Otherwise it has to hold and sort all its rows by folder first. A task with more
    folders than may be open sorts only the rows of the others.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, so that it need not be installed there. Once per session is enough."""
    if any(name.startswith("roadpulse-") for name in spark.sparkContext._python_includes):
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(), f"roadpulse-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
