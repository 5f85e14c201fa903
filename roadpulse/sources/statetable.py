"""A keyed state table kept as numbered versions in one folder.

Each merge reads the newest complete version, merges a batch into it and
writes the result as the next version; the written version is the new
state and also cuts the plan's lineage.  A version counts only once its
write has committed (Spark's ``_SUCCESS`` marker), so a merge that dies
half-way leaves the previous version in force and can simply be rerun.

A state that counts distinct ``(key, timestep)`` pairs keeps the pairs it
has counted in ``seen/step_bucket=B/v=N``: the pairs first counted by
version N, in buckets of a fixed number of steps.  A merge reads only the
buckets its batch's steps fall in, so its cost follows the batch, not the
history; only the one-row-per-key summary is rewritten.  Pairs of a version
that never committed are ignored, and a rerun of that version replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` whose write has committed, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None for a table with no version yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]:010d}")


def merge_into(spark: SparkSession, root: str, batch: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: str = "id",
               partitions: int | None = None) -> int:
    """Merge ``batch`` into the newest version and commit the result as the next one."""
    versions = committed_versions(spark, root)
    merged = merge(latest(spark, root), batch)
    if partitions:
        merged = merged.repartition(partitions, key)
    number = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={number:010d}")
    return number


def _seen_buckets(spark: SparkSession, root: str, lo: int, hi: int) -> list[str]:
    """Folders of the seen-pair buckets from ``lo`` to ``hi`` that exist."""
    fs, hseen = _fs(spark, f"{root.rstrip('/')}/seen")
    if not fs.exists(hseen):
        return []
    out = []
    for status in fs.listStatus(hseen):
        name = status.getPath().getName()
        if name.startswith("step_bucket=") and lo <= int(name[len("step_bucket="):]) <= hi:
            out.append(status.getPath().toString())
    return out


def _seen_schema(pairs: DataFrame) -> StructType:
    return StructType(list(pairs.schema.fields) + [StructField("step_bucket", LongType()),
                                                   StructField("v", LongType())])


def merge_counting_pairs(spark: SparkSession, root: str, batch: DataFrame, pairs: DataFrame, bucket: F.Column,
                         merge: Callable[[DataFrame | None, DataFrame, DataFrame | None], DataFrame]) -> int:
    """Merge ``batch`` into the newest version, counting only ``pairs`` not counted before.

    ``pairs`` are the batch's distinct pairs and ``bucket`` their step bucket;
    ``merge(state, batch, new_pairs)`` builds the next summary.  The new pairs
    are written under ``seen/`` as this version's, then the summary is
    committed.
    """
    root = root.rstrip("/")
    versions = committed_versions(spark, root)
    number = (versions[-1] + 1) if versions else 1
    state = latest(spark, root)
    keys = pairs.columns
    pairs = pairs.withColumn("step_bucket", bucket)
    if state is not None:
        lo, hi = batch.agg(F.min(bucket), F.max(bucket)).first()
        folders = _seen_buckets(spark, root, lo, hi) if lo is not None else []
        if folders:
            seen = (spark.read.schema(_seen_schema(pairs.drop("step_bucket")))
                    .option("basePath", f"{root}/seen").parquet(*folders)
                    .where(F.col("v") <= F.lit(versions[-1])))
            pairs = pairs.join(seen.drop("v"), keys + ["step_bucket"], "left_anti")
    (pairs.withColumn("v", F.lit(number).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("step_bucket", "v").parquet(f"{root}/seen"))
    fs, _ = _fs(spark, root)
    written = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/seen/step_bucket=*/v={number}"))
    if written:
        new_pairs = (spark.read.schema(_seen_schema(pairs.drop("step_bucket")))
                     .option("basePath", f"{root}/seen").parquet(f"{root}/seen/step_bucket=*/v={number}")
                     .select(*keys))
    else:
        new_pairs = spark.createDataFrame([], pairs.select(*keys).schema)
    merged = merge(state, batch, new_pairs)
    merged.write.mode("overwrite").parquet(f"{root}/v={number:010d}")
    return number
