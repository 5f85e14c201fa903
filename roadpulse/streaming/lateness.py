"""Online speeding decisions with a short lateness allowance, and the records that come too late for them.

An aggregation under a watermark drops late rows without a trace.  Here each vehicle has
a small state of its own that sees the watermark: a reading counts for those of its
evaluation steps that are still open, and a record whose last step has closed is set
aside.  Every record is therefore either taken in or returned as late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadpulse.functions.columns import faster_than, step_event_time
from roadpulse.schemas import LOOKBACK_STEPS, SPEED_LIMIT, VEHICLE_STREAM
from roadpulse.session import run_dir
from roadpulse.sources import streamstore
from roadpulse.streaming.sources import run_to_end, state_on_disk, table_stream

ALLOWED_SECONDS = 30
DECIDED_DDL = "id string, eval_step bigint, offset bigint, late boolean"


class OpenSteps(StatefulProcessor):
    """Per vehicle, the evaluation steps at which it has been reported and that may still come up again.

    They are one value, read and written once per micro-batch: each access to the state
    is a message to another process.
    """

    def __init__(self, start_ms: int) -> None:
        self.start_ms = start_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.reported = handle.getValueState("reported", "eval_steps array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        closed = (timerValues.getCurrentWatermarkInMs() - self.start_ms) // 1000
        stored = self.reported.get()
        before = set(stored[0]) if stored else set()
        known = {step for step in before if step > closed}
        found = []
        for batch in rows:
            for row in batch.itertuples(index=False):
                if row.last_step <= closed:
                    found.append((key[0], None, row.offset, True))
                elif row.sped:
                    for step in range(max(row.first_step, closed + 1), row.last_step + 1):
                        if step not in known:
                            known.add(step)
                            found.append((key[0], step, None, False))
        if known and known != before:
            self.reported.update((sorted(known),))
            if max(known) > max(before, default=-1):
                for timer in list(self.handle.listTimers()) if before else []:
                    self.handle.deleteTimer(timer)
                self.handle.registerTimer(self.start_ms + 1000 * max(known))
        yield _decided(found)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """All reported steps have closed: forget the vehicle."""
        self.reported.clear()
        yield _decided([])

    def close(self) -> None:
        pass


def _decided(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["id", "eval_step", "offset", "late"]).astype({"eval_step": "Int64", "offset": "Int64"})


def decide_or_set_aside(readings: DataFrame, allowed_seconds: int = ALLOWED_SECONDS, limit: float = SPEED_LIMIT,
                        lookback: int = LOOKBACK_STEPS) -> DataFrame:
    """Speeding decisions (id, eval_step) and late records (id, offset) of a stream of vehicle readings.

    A step closes once a reading ``allowed_seconds`` newer has come in an earlier
    micro-batch.  Readings without an id or a step can't be decided on and are left out.
    """
    t = F.col("timestep").cast("double")
    rows = (readings.where(F.col("id").isNotNull() & t.isNotNull() & ~F.isnan(t))
            .withColumn("event_time", step_event_time(F.floor(t))).withWatermark("event_time", f"{allowed_seconds} seconds")
            # Without its event time column a late row reaches the state, which then sees the watermark itself.
            .select("id", "offset", F.ceil(t).cast("bigint").alias("first_step"),
                    (F.ceil(t + lookback) - 1).cast("bigint").alias("last_step"), faster_than("speed", limit).alias("sped")))
    start_ms = 1000 * int(readings.sparkSession.range(1).select(F.unix_seconds(step_event_time(F.lit(0)))).first()[0])
    return rows.groupBy("id").transformWithStateInPandas(
        OpenSteps(start_ms), outputStructType=DECIDED_DDL, outputMode="Append", timeMode="EventTime")


def run_late_drops(spark: SparkSession, records: DataFrame, root: str, allowed_seconds: int = ALLOWED_SECONDS) -> DataFrame:
    """Decide on all new records and return every decision and late record so far."""
    decided = decide_or_set_aside(streamstore.decode_stream(records, VEHICLE_STREAM), allowed_seconds)
    with state_on_disk(spark):
        run_to_end(decided.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
                   .trigger(availableNow=True).start(f"{root}/decided"))
    return spark.read.schema(DECIDED_DDL).parquet(f"{root}/decided")


def stream_late_record_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding decisions made online within a short time, and the records that came too late for theirs."""
    return run_late_drops(spark, table_stream(spark, data_dir, "stream_records"), run_dir(spark, "late-drops"))
