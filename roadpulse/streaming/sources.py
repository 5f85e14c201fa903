"""Streaming reads of the telemetry tables and the sinks the streaming jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.sources.jsonlog import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


FILES_PER_BATCH = 256


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a file stream: files already there, then every new file.

    The schema is taken from the table's footers, never inferred per batch.
    A table kept as a single file is streamed from its folder with a file
    name filter.  A backlog is taken in micro-batches of at most
    ``max_files_per_trigger`` files, so state and memory stay bounded.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks, not in their heaps."""
    before = spark.conf.get(STORE_KEY)
    spark.conf.set(STORE_KEY, STORE)
    try:
        yield
    finally:
        spark.conf.set(STORE_KEY, before)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for one-shot queries to finish and raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def batch_folder_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<out>/batch_id=<n>``.

    A batch that is replayed after a restart overwrites its own folder, so
    the folder holds each batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id:012d}")
    return write


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """Every micro-batch written by :func:`batch_folder_writer`, with its ``batch_id``."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema.add("batch_id", "bigint"))
    return spark.read.parquet(out)
