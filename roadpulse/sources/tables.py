"""Readers for the Parquet tables of a telemetry data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("vehicle_log", "lane_log", "lane_network", "stream_records", "vehicle_types", "rule_triggers")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trigger_steps(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    """Distinct evaluation steps of one rule, as column ``eval_step``."""
    from pyspark.sql import functions as F
    return (read_table(spark, data_dir, "rule_triggers")
            .where(F.col("rule") == rule)
            .select(F.col("step").cast("bigint").alias("eval_step"))
            .distinct())


def query(spark: SparkSession, sql: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run ``sql`` with ``tables`` bound by name and ``params`` as named ``:parameters``.

    The DataFrames are passed as SQL table arguments, not registered in the
    session catalog, so concurrent jobs cannot see each other's names; write
    ``{name}`` in the text where a table goes.
    """
    return spark.sql(sql, args=params or None, **tables)
