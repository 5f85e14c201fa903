"""Shared helpers: written intermediate tables, row numbers without large groups, text slabs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.session import run_dir

ROWS_PER_CELL = 200_000
LEAST_PARTITION, MOST_PARTITION = 8 << 20, 256 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps read the files, so a lost executor costs only its own tasks and
    nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_partitions(spark: SparkSession, size: int) -> int:
    """How many partitions to cut ``size`` bytes of text into.

    Three per core, but none smaller than ``LEAST_PARTITION`` or larger than
    ``MOST_PARTITION`` bytes, so their number stays small on a large table.
    """
    return max(size // MOST_PARTITION, min(size // LEAST_PARTITION, 3 * spark.sparkContext.defaultParallelism)) + 1


def number_rows(df: DataFrame, group: str, key: Column, order: Sequence[str], name: str,
                rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    A group may hold a large share of the table. Its rows are dealt to cells by a
    hash of ``key``, numbered inside the cell, and shifted by the size of the
    cells before, so no task ever holds a whole group. ``df`` is read twice; pass
    a written table.
    """
    cells = df.count() // rows_per_cell + 1
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (celled.groupBy(group, "_cell").count()
               .select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    numbered = celled.withColumn("_place", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(name, (F.col("_before") + F.col("_place")).cast("long"))
            .drop("_cell", "_group", "_at", "_before", "_place"))


def slabs(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items whose sizes add up to at most ``limit``; a larger item stands alone."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)
